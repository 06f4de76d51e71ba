"""Online Viterbi decoding that emits a move as soon as all survivor paths agree on it.

Each state's best path ends at a node in a backpointer tree. Nodes are reference counted and released when the count
reaches zero. Once a tree level has a single live node, that node is an ancestor of every survivor and therefore final
(Šrámek, Brejová and Vinař, 2007). Memory use scales with the unresolved suffix, not the input length.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Move(NamedTuple):
    """A transition into ``state``. Ties between equal-cost paths go to the lexicographically smallest labels."""

    label: str | int
    cost: int
    state: int


# The transitions available at one step, keyed by source state.
type Moves = Mapping[int, Sequence[Move]]


@dataclass(slots=True, eq=False)
class _Node:
    parent: "_Node | None"
    move: Move
    total: int
    references: int = 1


class ViterbiDecoder:
    """Tracks the minimum-cost paths from ``state``.

    Paths that cost more than ``margin`` above the best are pruned, so such paths must never be able to become optimal.
    """

    def __init__(self, state: int, margin: int):
        self._margin = margin
        # Survivors stay sorted by their full unresolved suffixes, so their ranks break ties without backtracking.
        self._survivors = [_Node(None, Move("", 0, state), 0)]
        self._levels: deque[list[_Node]] = deque()

    @property
    def unresolved(self) -> int:
        """The number of steps on which the survivors still disagree."""
        return len(self._levels)

    def advance(self, moves: Moves) -> list[Move]:
        """Advance one step and return the newly finalized moves, oldest first."""
        candidates = sorted(
            (node.total + move.cost, rank, move)
            for rank, node in enumerate(self._survivors)
            for move in moves.get(node.move.state, ())
        )
        best_by_state = {}
        for total, rank, move in candidates:
            if total <= candidates[0][0] + self._margin:
                best_by_state.setdefault(move.state, (rank, move, total))

        level = [
            _Node(self._survivors[rank], move, total)
            for rank, move, total in sorted(best_by_state.values())
        ]
        for node in level:
            node.parent.references += 1
        for node in self._survivors:
            _release(node)
        self._survivors = level
        self._levels.append(level)
        return list(self._coalesced())

    def outcomes(self) -> list[Move]:
        """Collapse all steps so far into one move per survivor, labeled with its tie-breaking rank."""
        return [
            Move(rank, node.total, node.move.state)
            for rank, node in enumerate(self._survivors)
        ]

    def _coalesced(self) -> Iterator[Move]:
        while self._levels:
            ancestor, *other_nodes = (
                node for node in self._levels[0] if node.references
            )
            if other_nodes:
                return
            self._levels.popleft()
            ancestor.parent = None
            yield ancestor.move


def decode[Item](
    steps: Iterable[tuple[Item, Moves]], state: int, margin: int
) -> Iterator[tuple[Item, int, Move]]:
    """Yield ``(item, previous state, move)`` for each step on the best path. The last step must end in one state."""
    decoder = ViterbiDecoder(state, margin)
    pending_items = deque()
    for item, moves in steps:
        pending_items.append(item)
        for move in decoder.advance(moves):
            yield pending_items.popleft(), state, move
            state = move.state


def _release(node: _Node | None) -> None:
    while node:
        node.references -= 1
        if node.references:
            return
        node = node.parent

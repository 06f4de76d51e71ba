"""Minimum-cost repair of conversations ``(conv_id, turn, role, text)`` into the structure that chat templates require.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs. Roles are identified
by their first letter. A repair can keep a row, change its role, delete it, or insert an empty turn. Cost ties are
broken by the lexicographically smallest edit sequence, so the result never depends on the partitioning.

Long conversations are split into blocks. Each block computes its transition cost between every pair of states. Viterbi
decoding over these transitions, with one step per block, gives each block's entry and exit state on the best path.
The blocks are then decoded independently between those states.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256
from io import StringIO
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.llm.sorted_groups import map_sorted_groups
from tablelens.llm.survivor_viterbi import ViterbiDecoder, Move, Moves, decode
from tablelens.operators.joins import with_join_hint
from tablelens.workspace import materialize

DELETE, INSERT, KEEP, REROLE = "DIKR"
EDIT_COSTS = {KEEP: 0, REROLE: 2, INSERT: 2, DELETE: 3}
TRUNCATION_COST = 1
BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"
BLOCK_ROWS = 10_000

# State machine for a valid conversation, with transitions keyed by the role's first letter.
START, BRIEFED, ASKED, ANSWERED, END = range(5)
STATE_TRANSITIONS = {
    START: {"s": BRIEFED, "u": ASKED},
    BRIEFED: {"u": ASKED},
    ASKED: {"a": ANSWERED},
    ANSWERED: {"u": ASKED},
}
VALID_ROLE_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}
# Any path can follow any other path's continuation by inserting a missing assistant turn and deleting a system turn.
PRUNING_MARGIN = EDIT_COSTS[INSERT] + EDIT_COSTS[DELETE]

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_TURN_COLUMNS = ["conv_id", "turn", "role", "text"]
_BLOCK_KEY = ["conv_id", "block"]
_COUNT_COLUMNS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
# Spark samples keys to choose range partition bounds. Only a prefix of this length is sampled; sorting uses the full text.
_SAMPLED_CHARACTERS = 64


@dataclass(frozen=True)
class RepairResult:
    """Edits for conversations decoded in a single task (``whole``) and those decoded in blocks (``split``)."""

    whole: DataFrame
    split: DataFrame

    def edits(self) -> DataFrame:
        """Return one row per ``edit`` (a one-letter code); ``block`` and ``position`` give its order in the conversation.

        Each row has the input columns (null for an insert), the ``fault``, the ``repaired_role`` (null for a delete)
        and the ``cost``. Consecutive deletes of identical rows share one entry, with their count in ``copies``.
        """
        return self.whole.union(self.split)

    def turns(self) -> DataFrame:
        """Return the repaired conversations as ``(conv_id, block, position, role, text)``."""
        remaining = self.edits().filter(F.col("edit") != DELETE).fillna("", "text")
        return remaining.select(
            *_BLOCK_KEY, "position", F.col("repaired_role").alias("role"), "text"
        )

    def report(self) -> DataFrame:
        """Return each conversation's fault counts, repair ``cost``, edit sequence (``audit``) and ``repaired_sha256``.

        ``gaps`` counts missing turn numbers, ``illegal`` counts adjacent turns with an invalid role transition, and
        each fault type has its own count. The digest covers the repaired ``role:text`` lines. It must be computed in
        order, so the edits of a split conversation are streamed through one task, which buffers only the audit string.
        """
        sorted_edits = self.split.repartition("conv_id").sortWithinPartitions(
            *_BLOCK_KEY, "position"
        )
        counts_ddl = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
        schema = f"{_nullable_ddl(self.whole, 'conv_id')}, {counts_ddl}, audit string, repaired_sha256 string"
        whole, split = (
            map_sorted_groups(df, ["conv_id"], _summarize_edits, schema)
            for df in (self.whole, sorted_edits)
        )
        return whole.union(split)


def repair_conversations(
    turns: DataFrame, block_rows: int = BLOCK_ROWS
) -> RepairResult:
    """Find the minimum-cost repair for each conversation. The result doesn't depend on ``block_rows``.

    Rows are ordered by turn, role and text, nulls first. Each row gets the first fault that applies: blank (null, empty
    or whitespace), duplicate (same role and text as an earlier row, including exact copies) or truncated (doesn't end
    in one of ``.!?``). Blank and duplicate rows are always deleted. A null role is never valid, and a null ``conv_id``
    is treated like any other id. Long texts are never shortened, other columns are ignored, and empty input returns
    empty results.
    """
    rows = turns.select(_TURN_COLUMNS)
    long_ids = materialize(
        rows.groupBy(F.col("conv_id").alias("long_id"))
        .count()
        .filter(F.col("count") > block_rows)
    )
    if long_ids.isEmpty():
        whole = _decode_blocks(_assign_single_blocks(rows))
        return RepairResult(whole, whole.limit(0))
    lookup = with_join_hint(long_ids)
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))
    blocks = _split_into_blocks(rows.join(lookup, is_long, "left_semi"), block_rows)
    return RepairResult(
        _decode_blocks(_assign_single_blocks(rows.join(lookup, is_long, "left_anti"))),
        _decode_blocks(_with_boundary_states(blocks).repartition(*_BLOCK_KEY)),
    )


def _assign_single_blocks(rows: DataFrame) -> DataFrame:
    duplicate_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    block_columns = {
        "block": F.lit(0).cast("long"),
        "entry": F.lit(START),
        "exit": F.lit(END),
    }
    fault = _classify_fault(F.row_number().over(duplicate_window) > 1)
    return _deduplicate_with_counts(rows.repartition("conv_id")).withColumns(
        block_columns | {"fault": fault}
    )


def _split_into_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Deduplicate rows and add their ``fault``, plus ``place`` and ``block`` ids that increase in sort order."""
    message_hash = F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256)
    partitioned = _deduplicate_with_counts(rows).repartitionByRange(
        *_TURN_COLUMNS[:-1], F.substring("text", 1, _SAMPLED_CHARACTERS)
    )
    indexed = materialize(
        partitioned.sortWithinPartitions(_TURN_COLUMNS).withColumns(
            {"place": F.monotonically_increasing_id(), "said": message_hash}
        )
    )
    first_occurrences = (
        indexed.groupBy("said")
        .agg(F.min("place").alias("first"), F.count("*").alias("times"))
        .filter("times > 1")
    )
    return indexed.join(
        with_join_hint(materialize(first_occurrences)), "said", "left"
    ).select(
        *(*_TURN_COLUMNS, "copies", "place"),
        F.expr(f"place div {block_rows}").alias("block"),
        _classify_fault(F.col("place") > F.col("first")).alias("fault"),
    )


def _with_boundary_states(blocks: DataFrame) -> DataFrame:
    """Add each block's ``entry`` and ``exit`` state on the best path through the whole conversation."""
    key_ddl = _nullable_ddl(blocks, *_BLOCK_KEY)
    turn_metadata = (
        blocks.select(*_BLOCK_KEY, "place", "role", "fault")
        .repartition(*_BLOCK_KEY)
        .sortWithinPartitions("place")
    )
    transitions = map_sorted_groups(
        turn_metadata,
        _BLOCK_KEY,
        _compute_block_transitions,
        f"{key_ddl}, moves array<array<array<long>>>",
    )
    sorted_transitions = transitions.repartition("conv_id").sortWithinPartitions(
        _BLOCK_KEY
    )
    states = materialize(
        map_sorted_groups(
            sorted_transitions,
            ["conv_id"],
            _resolve_boundary_states,
            f"{key_ddl}, entry int, exit int",
        )
    )
    join_condition = F.col("conv_id").eqNullSafe(F.col("own_id")) & (
        F.col("block") == F.col("own_block")
    )
    return blocks.join(
        with_join_hint(states.toDF("own_id", "own_block", "entry", "exit")),
        join_condition,
    )


def _decode_blocks(blocks: DataFrame) -> DataFrame:
    """Decode each block into edits. All rows of a block must already be in the same partition."""
    sorted_rows = blocks.select(
        *_TURN_COLUMNS, "block", "copies", "fault", "entry", "exit"
    ).sortWithinPartitions(_TURN_COLUMNS)
    edit_ddl = "position int, copies long, fault string, edit string, repaired_role string, cost long"
    return map_sorted_groups(
        sorted_rows,
        _BLOCK_KEY,
        _decode_block,
        f"{_nullable_ddl(blocks, *_TURN_COLUMNS, 'block')}, {edit_ddl}",
    )


def _deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(_TURN_COLUMNS).agg(F.count("*").alias("copies"))


def _classify_fault(is_duplicate: Column) -> Column:
    trimmed = F.rtrim(F.coalesce("text", F.lit("")), F.lit(_WHITE_SPACE))
    is_complete = F.substring(trimmed, -1, 1).isin(*".!?")
    return (
        F.when(trimmed == "", BLANK)
        .when(is_duplicate, DUPLICATE)
        .when(~is_complete, TRUNCATED)
    )


def _nullable_ddl(table: DataFrame, *names: str) -> str:
    return table.select(*names).schema.toNullable().toDDL()


def _expected_transition(state: int) -> tuple[str, int]:
    """Return the role that an inserted or reassigned turn must take in ``state``, and the next state."""
    return ("assistant", ANSWERED) if state == ASKED else ("user", ASKED)


def _edit_cost(edit: str, fault: str | None) -> int:
    return EDIT_COSTS[edit] + (
        TRUNCATION_COST if fault == TRUNCATED and edit in (KEEP, REROLE) else 0
    )


def _build_move(edits: str, state: int, fault: str | None = None) -> Move:
    return Move(edits, sum(_edit_cost(edit, fault) for edit in edits), state)


@cache
def _candidate_moves(initial: str, fault: str | None) -> Moves:
    """Return the moves that consume one row, for each state.

    Inserts are placed as late as possible, since a delete sorts before them. Two consecutive inserts are never optimal.
    """
    moves = {}
    for state in STATE_TRANSITIONS:
        next_states = {DELETE: state}
        if fault not in (BLANK, DUPLICATE):
            for prefix, intermediate_state in (
                ("", state),
                (INSERT, _expected_transition(state)[1]),
            ):
                next_states[prefix + REROLE] = _expected_transition(intermediate_state)[
                    1
                ]
                if initial in STATE_TRANSITIONS[intermediate_state]:
                    next_states[prefix + KEEP] = STATE_TRANSITIONS[intermediate_state][
                        initial
                    ]
        moves[state] = [
            _build_move(edits, next_state, fault)
            for edits, next_state in next_states.items()
        ]
    return moves


def _row_moves(row: dict) -> Moves:
    return _candidate_moves(_role_initial(row), row["fault"])


def _role_initial(row: dict) -> str:
    return (row["role"] or "")[:1]


@cache
def _exit_moves(state: int) -> Moves:
    """Return the moves after a block's last row: require ``state``, or for ``END``, insert any missing final turns."""
    if state != END:
        return {state: [_build_move("", state)]}
    missing_turns = {START: 0, BRIEFED: 2, ASKED: 1, ANSWERED: 0}
    return {
        last_state: [_build_move(INSERT * count, END)]
        for last_state, count in missing_turns.items()
    }


def _compute_block_transitions(rows: Iterator[dict]) -> Iterator[dict]:
    decoders = [ViterbiDecoder(state, PRUNING_MARGIN) for state in STATE_TRANSITIONS]
    for row in rows:
        for decoder in decoders:
            decoder.advance(_row_moves(row))
    yield {"moves": [decoder.outcomes() for decoder in decoders]}


def _resolve_boundary_states(blocks: Iterator[dict]) -> Iterator[dict]:
    steps = (
        (
            block["block"],
            {
                state: [Move(*move) for move in moves]
                for state, moves in zip(STATE_TRANSITIONS, block["moves"])
            },
        )
        for block in blocks
    )
    path = decode(chain(steps, [(None, _exit_moves(END))]), START, PRUNING_MARGIN)
    for (block, entry_state, move), (next_block, *_) in pairwise(path):
        yield {
            "block": block,
            "entry": entry_state,
            "exit": END if next_block is None else move.state,
        }


def _decode_block(rows: Iterator[dict]) -> Iterator[dict]:
    first_row = next(rows)
    steps = chain(
        ((row, _row_moves(row)) for row in chain([first_row], rows)),
        [(None, _exit_moves(first_row["exit"]))],
    )
    edits = (
        edit
        for step in decode(steps, first_row["entry"], PRUNING_MARGIN)
        for edit in _expand_move(*step)
    )
    return (edit | {"position": position} for position, edit in enumerate(edits))


def _expand_move(row: dict | None, state: int, move: Move) -> Iterator[dict]:
    """Yield a move's edit records. Extra copies of a row are deleted on every path, so they bypass the decoder."""
    for edit in move.label:
        expected_role, state = _expected_transition(state)
        if edit == INSERT:
            yield {
                "edit": edit,
                "repaired_role": expected_role,
                "cost": EDIT_COSTS[edit],
                "copies": 1,
            }
            continue
        role = {KEEP: row["role"], REROLE: expected_role}.get(edit)
        yield row | {
            "edit": edit,
            "repaired_role": role,
            "cost": _edit_cost(edit, row["fault"]),
            "copies": 1,
        }
        if extra_copies := row["copies"] - 1:
            fault = BLANK if row["fault"] == BLANK else DUPLICATE
            yield row | {
                "edit": DELETE,
                "fault": fault,
                "cost": EDIT_COSTS[DELETE] * extra_copies,
                "copies": extra_copies,
            }


def _summarize_edits(edits: Iterator[dict]) -> Iterator[dict]:
    counts = Counter()
    audit = StringIO()
    digest = sha256()
    last_turn = None
    last_initial = None
    separator = ""
    for edit in edits:
        audit.write(edit["edit"] * edit["copies"])
        counts["cost"] += edit["cost"]
        if edit["edit"] != DELETE:
            digest.update(
                f"{separator}{edit['repaired_role']}:{edit['text'] or ''}".encode()
            )
            separator = "\n"
        if edit["edit"] != INSERT:
            counts[edit["fault"]] += edit["copies"]
            is_invalid_transition = (
                last_initial is not None
                and (last_initial, _role_initial(edit)) not in VALID_ROLE_PAIRS
            )
            counts["illegal"] += is_invalid_transition + edit["copies"] - 1
            if last_turn is not None:
                counts["gaps"] += max(edit["turn"] - last_turn - 1, 0)
            last_turn = edit["turn"]
            last_initial = _role_initial(edit)
    yield {name: counts[name] for name in _COUNT_COLUMNS} | {
        "audit": audit.getvalue(),
        "repaired_sha256": digest.hexdigest(),
    }

"""Per-task logic of the spelling search: index a shard of words and find the pairs at edit distance 1.

The index is a bidirectional FM-index (Lam et al., 2009) of the cyclic text ``$word$word...``. A matched substring is
represented by its suffix array interval in that text and the interval of its reverse in the reversed text, so it can be
extended in either direction. All searches in a shard are vectorized as the columns of one ``matches`` array, whose rows
are the search ID, the next text position to read, the start ranks of both intervals, and their common size.
"""

from collections.abc import Iterator, Sequence

import numpy as np

DELIMITER = 0
LEFT, RIGHT = -1, 1

_SEARCH, _AT, _RANK, _MIRRORED_RANK, _SIZE = range(5)
# For each direction: the interval updated by a BWT lookup, and the paired interval that is only narrowed.
_INTERVALS = {LEFT: (_RANK, _MIRRORED_RANK), RIGHT: (_MIRRORED_RANK, _RANK)}


class WordIndex:
    """A bidirectional FM-index of distinct, non-empty words. Word IDs follow the input order."""

    def __init__(self, words: Sequence[str]):
        self.lengths = np.fromiter(map(len, words), np.int64)
        symbols = (
            np.unique(
                np.frombuffer("".join(words).encode("utf-32-le"), np.uint32),
                return_inverse=True,
            )[1]
            + 1
        )
        text = np.insert(symbols, np.cumsum(self.lengths) - self.lengths, DELIMITER)
        self._text = np.append(text, DELIMITER)
        self._starts = np.flatnonzero(text == DELIMITER)
        suffix_array = _sort_rotations(text)
        reversed_text = text[::-1]
        self._word_at_rank = np.searchsorted(self._starts, suffix_array[: len(words)])
        self._transforms = {
            LEFT: _BurrowsWheelerTransform(text[suffix_array - 1]),
            RIGHT: _BurrowsWheelerTransform(
                reversed_text[_sort_rotations(reversed_text) - 1]
            ),
        }

    def near_pairs(
        self, word_ids: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays ``(word_ids, neighbor_ids)``, where one edit in a word's ``[start:end]`` gives its neighbor.

        Each span must lie within one half of its word. The two search schemes match the other half exactly, from the
        span to the delimiter, and then reverse direction. The only edits tried are deleting a character (only the
        first of a run) and substituting a smaller one. Each pair is therefore found exactly once if the spans cover
        every character once.
        """
        first = self._starts[word_ids] + start + 1
        last = self._starts[word_ids] + end
        in_right_half = start >= self.lengths[word_ids] // 2
        for step, mask, begin, stop in (
            (RIGHT, in_right_half, first, last),
            (LEFT, ~in_right_half, last, first),
        ):
            search_ids = np.flatnonzero(mask)
            initial = np.array(
                np.broadcast_arrays(
                    search_ids, begin[search_ids] - step, 0, 0, len(self._text) - 1
                )
            )
            exact = self._match_to_delimiter(initial, -step)
            exact[_AT] = begin[exact[_SEARCH]]
            while exact.size:
                found = self._match_to_delimiter(self._with_error(exact, step), step)
                yield word_ids[found[_SEARCH]], self._word_at_rank[found[_RANK]]
                exact = exact[:, exact[_AT] != stop[exact[_SEARCH]]]
                exact = self._extend(exact, self._text[exact[_AT]], step)

    def _with_error(self, matches: np.ndarray, step: int) -> np.ndarray:
        """Substitute or delete each search's next character. Only substitutions present in its interval are tried."""
        expected = self._text[matches[_AT]]
        low = matches[_INTERVALS[step][0]]
        match_idx, symbols = self._transforms[step].symbols_in(
            low, low + matches[_SIZE]
        )
        is_valid = (symbols != DELIMITER) & (symbols < expected[match_idx])
        deletions = matches[:, expected != self._text[matches[_AT] - 1]]
        deletions[_AT] += step
        return np.hstack(
            [
                self._extend(matches[:, match_idx[is_valid]], symbols[is_valid], step),
                deletions,
            ]
        )

    def _match_to_delimiter(self, matches: np.ndarray, step: int) -> np.ndarray:
        """Return the matches that extend exactly up to and including the next delimiter."""
        finished = [matches[:, :0]]
        while matches.size:
            symbols = self._text[matches[_AT]]
            matches = self._extend(matches, symbols, step)
            has_match = matches[_SIZE] > 0
            at_end = symbols == DELIMITER
            finished.append(matches[:, has_match & at_end])
            matches = matches[:, has_match & ~at_end]
        return np.hstack(finished)

    def _extend(
        self, matches: np.ndarray, symbols: np.ndarray, step: int
    ) -> np.ndarray:
        lookup_row, paired_row = _INTERVALS[step]
        extended = matches.copy()
        low = matches[lookup_row]
        extended[lookup_row], extended[_SIZE], num_smaller = self._transforms[
            step
        ].prepend(low, low + matches[_SIZE], symbols)
        extended[paired_row] += num_smaller
        extended[_AT] += step
        return extended


class _BurrowsWheelerTransform:
    """A Burrows-Wheeler transform stored as a wavelet matrix, whose size is logarithmic in the alphabet size."""

    def __init__(self, symbols: np.ndarray):
        self._zeros_before = {}
        for bit in reversed(range(int(symbols.max()).bit_length())):
            is_zero = (symbols >> bit) & 1 == 0
            self._zeros_before[bit] = np.append(0, np.cumsum(is_zero)).astype(np.int32)
            symbols = np.append(symbols[is_zero], symbols[~is_zero])
        # Equal symbols are now contiguous. Compute the offset from each run to its symbol's suffix array bucket.
        counts = np.bincount(symbols)
        run_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._shift = np.cumsum(counts) - counts
        self._shift[symbols[run_starts]] -= run_starts

    def prepend(
        self, low: np.ndarray, high: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run one backward search step. Return each interval's new start rank, new size and smaller-symbol count."""
        num_smaller = np.zeros_like(low)
        for bit, zeros in self._zeros_before.items():
            is_one = (symbols >> bit) & 1 == 1
            zeros_low = zeros[low]
            zeros_high = zeros[high]
            num_smaller += is_one * (zeros_high - zeros_low)
            low = np.where(is_one, zeros[-1] + low - zeros_low, zeros_low)
            high = np.where(is_one, zeros[-1] + high - zeros_high, zeros_high)
        return low + self._shift[symbols], high - low, num_smaller

    def symbols_in(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the arrays ``(interval_idx, symbols)``, with one entry per distinct symbol in each interval."""
        interval_idx = np.arange(len(low))
        symbols = np.zeros_like(low)
        for bit, zeros in self._zeros_before.items():
            low, high = (
                np.append(zeros[bound], zeros[-1] + bound - zeros[bound])
                for bound in (low, high)
            )
            non_empty = low < high
            interval_idx = np.tile(interval_idx, 2)[non_empty]
            symbols = np.append(symbols, symbols | 1 << bit)[non_empty]
            low, high = low[non_empty], high[non_empty]
        return interval_idx, symbols


def _sort_rotations(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of a cyclic text's rotations in sorted order, using prefix doubling."""
    ranks, prefix_len = text, 1
    while prefix_len < len(text):
        ranks = ranks * (ranks.max() + 1) + np.roll(ranks, -prefix_len)
        prefix_len = 2 * prefix_len
        if ranks.max() >= 1 << 31:
            unique_ranks, ranks = np.unique(ranks, return_inverse=True)
            if len(unique_ranks) == len(text):
                break
    return np.argsort(ranks)

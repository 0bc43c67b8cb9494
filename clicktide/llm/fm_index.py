"""An FM-index over a sequence of integer symbols, with vectorized search for batches of patterns."""

import numpy as np

from clicktide.llm.arrays import counts_to_offsets, run_start_mask

SAMPLE_EVERY = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The last symbol must be unique.

    Uses prefix doubling: each round doubles the compared prefix length and only re-sorts suffixes that are still tied.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    ranks = symbols.astype(np.int64)
    radix = max(size, int(symbols.max()) + 1)
    prefix_length = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = ranks[suffixes] * radix + ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        order = np.argsort(keys)
        is_group_start = run_start_mask(keys[order])
        suffix_array[tied] = suffixes = suffixes[order]
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        prefix_length *= 2
    return suffix_array


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._set_before = counts_to_offsets(np.bitwise_count(self._words))

    def bit_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        words = self._words[positions >> 6]
        bit_mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        return (words & bit_mask) != 0, self._set_before[
            positions >> 6
        ] + np.bitwise_count(words & (bit_mask - 1))


class WaveletTree:
    """A symbol sequence stored as one bit vector per level, with each level's nodes concatenated (a wavelet matrix).

    Each level stably partitions the symbols by their next bit, with zeros on the left and ones on the right.
    After the last level, all occurrences of a symbol are contiguous and form its *leaf*.
    """

    def __init__(self, symbols: np.ndarray):
        alphabet_size = int(symbols.max()) + 1
        self._levels = []
        for shift in reversed(range(max(1, (alphabet_size - 1).bit_length()))):
            bits = symbols & (1 << shift) != 0
            left = symbols.compress(~bits)
            self._levels.append((shift, BitVector(bits), len(left)))
            symbols = np.concatenate([left, symbols.compress(bits)])
        leaf_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position. Every symbol must occur in the sequence."""
        for shift, level, left_size in self._levels:
            _, ones = level.bit_and_rank(positions)
            positions = np.where(
                symbols >> shift & 1, left_size + ones, positions - ones
            )
        return positions - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and the number of times it occurs before that position."""
        symbols = np.zeros(len(positions), np.int64)
        for _, level, left_size in self._levels:
            bits, ones = level.bit_and_rank(positions)
            symbols = symbols * 2 + bits
            positions = np.where(bits, left_size + ones, positions - ones)
        return symbols, positions - self._leaf_starts[symbols]


class FMIndex:
    """The Burrows-Wheeler transform of non-negative symbols, with suffix positions sampled every ``sample_every``.

    A *row* is an index into the suffix array. The occurrences of a pattern form a contiguous range of rows.
    """

    def __init__(self, symbols: np.ndarray, sample_every: int = SAMPLE_EVERY):
        terminated = np.append(symbols + 1, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        self._occurrences = np.bincount(terminated)
        self._first_rows = counts_to_offsets(self._occurrences)
        self._preceding = WaveletTree(terminated[suffix_array - 1])
        is_sampled = suffix_array % sample_every == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a backward search for each pattern ``symbols[start:start + length]``.

        Return the indices of the matching patterns, and the first row and row count of each.
        """
        in_alphabet = np.concatenate([[False], self._occurrences[1:] > 0, [False]])
        unknown_cumsum = counts_to_offsets(~in_alphabet.take(symbols + 1, mode="clip"))
        pattern_ids = np.flatnonzero(
            unknown_cumsum[starts + lengths] == unknown_cumsum[starts]
        )
        starts = starts[pattern_ids]
        remaining = lengths[pattern_ids] - 1
        last_symbols = symbols[starts + remaining] + 1
        row_ranges = self._first_rows[np.stack([last_symbols, last_symbols + 1])]
        active = np.flatnonzero(remaining)
        while len(active):
            remaining[active] -= 1
            symbol = symbols[starts[active] + remaining[active]] + 1
            new_ranges = self._first_rows[symbol] + self._preceding.rank(
                symbol, row_ranges[:, active]
            )
            row_ranges[:, active] = new_ranges
            active = active[(new_ranges[0] < new_ranges[1]) & (remaining[active] > 0)]
        is_match = row_ranges[0] < row_ranges[1]
        return (
            pattern_ids[is_match],
            row_ranges[0, is_match],
            (row_ranges[1] - row_ranges[0])[is_match],
        )

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by following the LF mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled, sample_idx = self._is_sampled.bit_and_rank(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_idx[is_sampled]] + steps
            )
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._first_rows[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions

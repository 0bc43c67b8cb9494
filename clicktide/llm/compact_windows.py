"""Compact windows: all subsequences of a text that share a MinHash value, represented by three positions.

The Cartesian tree of a sequence has the minimum value at its root, with subtrees built from the values to its left
and right. A node ``root`` whose subtree spans ``left`` to ``right`` is the minimum of exactly those subsequences
that lie within that range and include it. Subtrees narrower than the minimum passage length are pruned, which
leaves about two windows per passage length instead of one MinHash value per position.
"""

from collections.abc import Iterator

import numpy as np

from clicktide.llm.arrays import expand_ranges, counts_to_offsets

# Break ties between equal hashes by hashed position, which keeps the tree shallow for repetitive text. The
# multiplier's modular inverse recovers the position from the minimum rank.
_HASH_MULTIPLIER = 0x9E3779B9
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
_HASH_MASK = 0xFFFFFFFF00000000


def _interleave(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    interleaved = np.empty(2 * len(first), np.int64)
    interleaved[::2], interleaved[1::2] = first, second
    return interleaved


def _find_wide_nodes(
    ranks: np.ndarray, offsets: np.ndarray, min_width: int
) -> np.ndarray:
    """Build the Cartesian trees top-down, level by level, and return the nodes spanning at least ``min_width`` values."""
    sequence_ids = np.arange(len(offsets) - 1)
    left = offsets[:-1]
    right = offsets[1:]
    levels = [np.empty((4, 0), np.int64)]
    while len(wide_indices := (right - left >= min_width).nonzero()[0]):
        sequence_ids = sequence_ids[wide_indices]
        left = left[wide_indices]
        right = right[wide_indices]
        # Pass the ranges in reverse order so that reduceat does not scan the values between them.
        min_ranks = np.minimum.reduceat(ranks, _interleave(left[::-1], right[::-1]))[
            -2::-2
        ]
        root = offsets[sequence_ids] + min_ranks.astype(np.uint32) * np.uint32(
            _HASH_MULTIPLIER_INVERSE
        )
        levels.append((sequence_ids, left, root, right))
        sequence_ids = sequence_ids.repeat(2)
        left = _interleave(left, root + 1)
        right = _interleave(root, right)
    nodes = np.concatenate(levels, axis=1)
    nodes[1:] -= offsets[nodes[0]]
    return nodes


def compact_windows(
    token_hashes: np.ndarray,
    counts: np.ndarray,
    min_width: int,
    multipliers: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield the windows spanning at least ``min_width`` tokens for each hash function, given by its multiplier.

    ``token_hashes`` are 64-bit hashes. Each result has four rows: the window's sequence index, and its ``left``,
    ``root`` and exclusive ``right`` positions within that sequence.
    """
    # Append a sentinel so that the end offset of the last sequence is a valid index.
    token_hashes = np.append(token_hashes, np.uint64(0))
    positions = np.append(expand_ranges(0, counts), 0)
    tie_breakers = (positions.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER)).astype(
        np.uint64
    )
    for multiplier in multipliers:
        ranks = token_hashes * multiplier
        ranks &= np.uint64(_HASH_MASK)
        ranks |= tie_breakers
        yield _find_wide_nodes(ranks, counts_to_offsets(counts), min_width)


def find_overlaps_at_depth(
    starts: np.ndarray, stops: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Self-join half-open intervals to find the ranges where at least ``depth`` of them overlap.

    For each range, return the indices of the intervals that define its start and its stop.
    """
    start_indices = np.argsort(starts)[depth - 1 :]
    stop_indices = np.argsort(stops)[: len(start_indices)]
    has_overlap = starts[start_indices] < stops[stop_indices]
    return start_indices[has_overlap], stop_indices[has_overlap]


def find_overlapping_sets(
    starts: np.ndarray, stops: np.ndarray, set_size: int
) -> np.ndarray:
    """Self-join half-open intervals, returning a row of indices for each set of ``set_size`` intervals that share a point."""
    order = np.argsort(starts)
    starts = starts[order]
    stops = stops[order]
    members = np.arange(len(order))[:, None]
    for _ in range(set_size - 1):
        next_indices = members[:, -1] + 1
        counts = np.searchsorted(starts, stops[members].min(axis=1)) - next_indices
        members = np.column_stack(
            [members.repeat(counts, axis=0), expand_ranges(next_indices, counts)]
        )
    return order[members]

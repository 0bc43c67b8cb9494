"""Verify candidate pairs by finding passages in a target excerpt that are near-duplicates of a source passage."""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from clicktide.llm.arrays import (
    odd_multipliers,
    counts_to_offsets,
    run_start_mask,
    segment_ids,
    rank_hashes,
)


@dataclass(frozen=True)
class PassageDedupConfig:
    """Duplicate criteria and MinHash search settings for passage deduplication.

    A duplicate passage has at least ``min_words`` words, and its shingle set has a Jaccard similarity of at least
    ``threshold`` with its source's. Two passages are compared if ``min_matches`` of their ``hashes`` MinHash values
    match. With the defaults, this gives 99.8% recall for pairs at the threshold.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 6
    min_matches: int = 2
    seed: int = 0

    def __post_init__(self):
        if not (
            1 <= self.shingle_words < self.min_words
            and 1 <= self.min_matches <= self.hashes
        ):
            raise ValueError(
                "a shingle must be shorter than a passage, and min_matches at most the number of hashes"
            )

    @property
    def min_shingles(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def windows_per_word(self) -> float:
        """The expected number of compact windows per word of a long text, across all hash functions."""
        return 2 * self.hashes / (self.min_shingles + 1)


class _ShingleIndex:
    """Position index of the shingle IDs on one side (target or source) of all pairs.

    ``place_of`` maps each ID to one of its positions, and ``repeats`` is a cumulative count of the other occurrences.
    """

    def __init__(self, numbers: np.ndarray, num_ids: int):
        self.numbers = numbers
        self.place_of = np.full(num_ids, -1)
        positions = np.arange(len(numbers))
        self.place_of[numbers] = positions
        self.is_repeat = self.place_of[numbers] != positions
        self.repeats = memoryview(counts_to_offsets(self.is_repeat))


class _RangeOverlap:
    """Incrementally track the distinct shingles of a target and a source range. The ranges may only grow."""

    def __init__(
        self,
        target: _ShingleIndex,
        source: _ShingleIndex,
        start: int,
        source_start: int,
    ):
        self._own = target.numbers
        self._source = source.numbers
        self._edges = (start, source_start, source_start)
        self._ours = set()
        self._theirs = set()
        self._either = set()

    def similarity(self, target_end: int, source_start: int, source_end: int) -> float:
        """Extend both ranges to the given bounds and return their Jaccard similarity."""
        (prev_target_end, prev_source_start, prev_source_end), self._edges = (
            self._edges,
            (target_end, source_start, source_end),
        )
        target_added = self._own[prev_target_end:target_end].tolist()
        source_added = (
            self._source[source_start:prev_source_start].tolist()
            + self._source[prev_source_end:source_end].tolist()
        )
        self._ours.update(target_added)
        self._theirs.update(source_added)
        self._either.update(target_added, source_added)
        return (len(self._ours) + len(self._theirs) - len(self._either)) / len(
            self._either
        )


def extract_shingles(excerpt: bytes, shingle_words: int) -> list[tuple[bytes, ...]]:
    """Return the excerpt's word n-grams, lowercasing ASCII letters and splitting on whitespace."""
    words = excerpt.lower().split()
    return list(zip(*(words[offset:] for offset in range(shingle_words))))


def _match_shingles(
    target: _ShingleIndex, source: _ShingleIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the target and source positions of the shared shingles, matched from left to right.

    A shingle repeated in the source uses its next occurrence after the previous match, falling back to its first.
    """
    target_positions = np.flatnonzero(source.place_of[target.numbers] >= 0)
    shared_ids = target.numbers[target_positions]
    source_positions = source.place_of[shared_ids]
    positions_by_id = defaultdict(list)
    is_repeated = np.zeros(len(source.place_of), bool)
    is_repeated[source.numbers[source.is_repeat]] = True
    ambiguous_matches = np.flatnonzero(is_repeated[shared_ids])
    if len(ambiguous_matches):
        repeated_positions = np.flatnonzero(is_repeated[source.numbers])
        for position, shingle_id in zip(
            repeated_positions.tolist(), source.numbers[repeated_positions].tolist()
        ):
            positions_by_id[shingle_id].append(position)
        resolved_positions = memoryview(source_positions)
        for match_index, shingle_id in zip(
            ambiguous_matches.tolist(), shared_ids[ambiguous_matches].tolist()
        ):
            candidates = positions_by_id[shingle_id]
            resolved_positions[match_index] = candidates[
                bisect_right(
                    candidates,
                    resolved_positions[match_index - 1] if match_index else -1,
                )
                % len(candidates)
            ]
    return target_positions, source_positions


def _find_last_similar_run(
    runs: list,
    first_run: int,
    target: _ShingleIndex,
    source: _ShingleIndex,
    min_shingles: int,
    threshold: float,
) -> int | None:
    """Extend a passage from ``runs[first_run]``. Return the last run index where it is long and similar enough, if any.

    Run lengths and repeat counts bound the similarity. Shingle sets are built only if those bounds are inconclusive.
    """
    target_start, _, source_start, _ = runs[first_run]
    target_end = target_start
    verified_end = target_start
    source_end = source_start
    max_gap = min_shingles // 2
    shared_count, overlap, last_run = 0, None, None
    for run_index in range(first_run, len(runs)):
        run_start, run_end, source_run_start, source_run_end = runs[run_index]
        # Treat a long gap as distinct content, however similar the surrounding text is.
        if (
            run_start - target_end > max_gap
            or not -max_gap <= source_run_start - source_end <= max_gap
            or target_end - verified_end > 2 * min_shingles
        ):
            break
        target_end = run_end
        shared_count = shared_count + run_end - run_start
        source_start = (
            source_run_start if source_run_start < source_start else source_start
        )
        source_end = source_run_end if source_run_end > source_end else source_end
        if (
            target_end - target_start < min_shingles
            or source_end - source_start < min_shingles
        ):
            continue
        union_size = (
            target_end - target_start + source_end - source_start - shared_count
        )
        target_repeats = target.repeats[target_end] - target.repeats[target_start]
        if (shared_count - target_repeats) / union_size < threshold:
            min_union_size = (
                union_size
                - target_repeats
                - source.repeats[source_end]
                + source.repeats[source_start]
            )
            if min_union_size > 0 and shared_count / min_union_size < threshold:
                continue
            overlap = overlap or _RangeOverlap(
                target, source, target_start, source_start
            )
            if overlap.similarity(target_end, source_start, source_end) < threshold:
                continue
        last_run, verified_end = run_index, target_end
    return last_run


def find_similar_passages_batch(
    shingles: np.ndarray, counts: np.ndarray, min_shingles: int, threshold: float
) -> Iterator[tuple[int, int, int]]:
    """Batch version of :func:`find_similar_passages` that yields ``(pair_id, start, end)`` for each range.

    ``shingles`` and ``counts`` hold the unsigned 64-bit hashes of all target excerpts, followed by those of their sources.
    """
    num_pairs = len(counts) // 2
    offsets = counts_to_offsets(counts[:num_pairs])
    # Salt the hashes per pair so that shingles cannot match across pairs.
    salts = (
        np.tile(odd_multipliers(num_pairs, 0, np.uint64), 2).repeat(counts)
        if num_pairs > 1
        else 0
    )
    shingle_ids, _, _ = rank_hashes((shingles ^ salts).view(np.int64))
    target, source = (
        _ShingleIndex(side, len(shingle_ids))
        for side in (shingle_ids[: offsets[-1]], shingle_ids[offsets[-1] :])
    )
    target_positions, source_positions = _match_shingles(target, source)
    if not len(target_positions):
        return

    # A run is a sequence of matches that are consecutive in both the target and the source.
    pair_ids = segment_ids(counts[:num_pairs])[target_positions]
    match_indices = np.arange(len(target_positions))
    first_matches = np.flatnonzero(
        run_start_mask(pair_ids)
        | run_start_mask(target_positions - match_indices)
        | run_start_mask(source_positions - match_indices)
    )
    last_matches = np.append(first_matches[1:], len(target_positions)) - 1
    run_bounds = (
        target_positions[first_matches],
        target_positions[last_matches] + 1,
        source_positions[first_matches],
        source_positions[last_matches] + 1,
    )
    all_runs = list(zip(*(bound.tolist() for bound in run_bounds)))
    run_offsets = target_positions[first_matches].searchsorted(offsets).tolist()
    for pair_id, offset in enumerate(offsets[:-1].tolist()):
        runs = all_runs[run_offsets[pair_id] : run_offsets[pair_id + 1]]
        first_run = 0
        while first_run < len(runs):
            last_run = _find_last_similar_run(
                runs, first_run, target, source, min_shingles, threshold
            )
            if last_run is None:
                first_run += 1
            else:
                yield pair_id, runs[first_run][0] - offset, runs[last_run][1] - offset
                first_run = last_run + 1


def find_similar_passages(
    target: Sequence, source: Sequence, min_shingles: int, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield ranges of ``target`` whose shingles have a Jaccard similarity of at least ``threshold`` with a ``source`` range.

    Both ranges contain at least ``min_shingles`` shingles, and start and end with a shared shingle. The inputs are
    either two arrays of 64-bit hashes or two lists of hashable values.
    """
    if isinstance(target, np.ndarray):
        shingles = np.concatenate([target, source]).view(np.uint64)
    else:
        shingle_ids = {}
        shingles = np.array(
            [
                shingle_ids.setdefault(shingle, len(shingle_ids))
                for shingle in (*target, *source)
            ],
            np.uint64,
        )
    for _, start, end in find_similar_passages_batch(
        shingles, np.array([len(target), len(source)]), min_shingles, threshold
    ):
        yield start, end

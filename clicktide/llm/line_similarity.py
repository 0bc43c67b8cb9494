"""Compute MinHash bands over lines' character shingles, and exact Jaccard similarity within small groups."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clicktide.llm.arrays import (
    expand_ranges,
    numbered,
    odd_multipliers,
    counts_to_offsets,
    segment_ids,
    mix_bits,
    slice_batches,
    slice_by_size,
)
from clicktide.llm.components import EDGE_SCHEMA, Edges, build_spanning_forest
from clicktide.llm.words import to_code_points, hash_ngrams

BAND_DTYPE = np.dtype([("key", "<i8"), ("line_id", "<i8")])
BAND_SCHEMA = "key long, line_id long"
# A batch's shingles are scanned many times, so they should fit in the CPU cache.
_SIGNATURE_BATCH_BYTES = 192 << 10
_VERIFY_BATCH_BYTES = 32 << 10


@dataclass(frozen=True)
class LineDedupConfig:
    """Settings for matching lines whose ``shingle_chars``-character shingle sets reach a Jaccard ``threshold``.

    A signature has enough bands of ``band_hashes`` MinHash values to achieve ``recall`` for pairs at the threshold.
    More similar pairs are missed far less often: 5 in a million at similarity 0.9 with the defaults.
    """

    shingle_chars: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    band_hashes: int = 6
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and min(self.shingle_chars, self.band_hashes) >= 1
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and shingles and bands cannot be empty"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to reach the target recall."""
        return math.ceil(
            math.log1p(-self.recall) / math.log1p(-(self.threshold**self.band_hashes))
        )


def _padded_code_points(
    lines: Sequence[str], rule: LineDedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Convert lines to code points, padding short ones to one shingle with line feeds, which no line contains."""
    return to_code_points([line.ljust(rule.shingle_chars, "\n") for line in lines])


def shingle_hashes(
    lines: pa.Array, rule: LineDedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every shingle, including duplicates, and the shingle count per line."""
    code_points, lengths = _padded_code_points(lines.to_pylist(), rule)
    hashes, counts = hash_ngrams(
        code_points.astype(np.uint64), lengths, rule.shingle_chars
    )
    return hashes.view(np.int64), counts


def band_records(
    batches: Iterator[pa.RecordBatch], rule: LineDedupConfig
) -> Iterator[np.ndarray]:
    """Yield arrays with one record of bucket ``key`` and ``line_id`` for each band of each ``line``."""
    hash_count = rule.bands * rule.band_hashes
    multipliers = odd_multipliers(hash_count, rule.seed, np.uint32)
    weights = odd_multipliers(hash_count, rule.seed + 1, np.uint64)[:, None]
    for batch in slice_batches(batches, "line", _SIGNATURE_BATCH_BYTES):
        lines = batch["line"].to_numpy(zero_copy_only=False)
        shingles, counts = hash_ngrams(
            *_padded_code_points(lines, rule), rule.shingle_chars
        )
        starts = counts_to_offsets(counts)[:-1]
        permuted = np.empty_like(shingles)
        signatures = np.empty((hash_count, len(lines)), np.uint32)
        for multiplier, min_hashes in zip(multipliers, signatures):
            np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), starts, out=min_hashes
            )
        records = np.empty((rule.bands, len(lines)), BAND_DTYPE)
        bands = (
            (signatures * weights).reshape(rule.bands, rule.band_hashes, -1).sum(axis=1)
        )
        records["key"], records["line_id"] = (
            mix_bits(bands).view(np.int64),
            batch["line_id"].to_numpy(),
        )
        yield records.ravel()


def _assign_shingle_ids(
    lines: Sequence[str], group_ids: np.ndarray, rule: LineDedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Assign consecutive ids to distinct shingles, group by group, without hashing. Also return per-line counts."""
    code_points, lengths = _padded_code_points(lines, rule)
    alphabet = np.cumsum(np.bincount(code_points) > 0)
    char_ids = alphabet[code_points]
    radix = int(alphabet[-1]) + 1
    codes = np.repeat(group_ids, lengths)
    upper_bound = len(lines)
    for offset in range(rule.shingle_chars):
        if (upper_bound * radix) >> 63:
            codes, upper_bound = numbered(codes), len(codes)
        codes *= radix
        codes[: len(codes) - offset] += char_ids[offset:]
        upper_bound *= radix
    counts = lengths - rule.shingle_chars + 1
    return (
        numbered(
            np.delete(
                codes,
                expand_ranges(
                    counts_to_offsets(lengths)[:-1] + counts, lengths - counts
                ),
            )
        ),
        counts,
    )


def _find_similar_edges(
    groups: pa.RecordBatch, rule: LineDedupConfig
) -> Iterator[Edges]:
    """Yield edges between each group's first ``probes`` lines and similar later lines not yet connected to them.

    Each line is represented as a bitset over its group's shingles. Each probe step is vectorized across all groups.
    """
    nodes, lines = (np.array(field) for field in groups["lines"].flatten().flatten())
    group_sizes = groups["lines"].value_lengths().to_numpy()
    probe_counts = groups["probes"].to_numpy()
    group_offsets = counts_to_offsets(group_sizes)
    group_ids = segment_ids(group_sizes)
    shingle_ids, counts = _assign_shingle_ids(lines, group_ids, rule)
    first_shingle_ids = shingle_ids[counts_to_offsets(counts)[group_offsets[:-1]]]
    widths = (
        np.diff(first_shingle_ids, append=shingle_ids.max() + 1)[group_ids] + 63
    ) // 64
    starts = counts_to_offsets(widths)
    bits = np.zeros(starts[-1] * 64, bool)
    bits[
        shingle_ids + np.repeat(starts[:-1] * 64 - first_shingle_ids[group_ids], counts)
    ] = True
    bitsets = np.packbits(bits).view(np.uint64)

    def count_shared_shingles(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        shared = (
            bitsets[expand_ranges(starts[left], widths[left])]
            & bitsets[expand_ranges(starts[right], widths[right])]
        )
        return np.add.reduceat(
            np.bitwise_count(shared),
            counts_to_offsets(widths[left])[:-1],
            dtype=np.int64,
        )

    set_sizes = count_shared_shingles(np.arange(len(lines)), np.arange(len(lines)))
    for step in range(probe_counts.max()):
        probe = (group_offsets[:-1] + step)[probe_counts > step]
        remaining = (group_sizes - step)[probe_counts > step]
        probe, candidate = np.repeat(probe, remaining), expand_ranges(probe, remaining)
        is_unmerged = nodes[probe] != nodes[candidate]
        probe = probe[is_unmerged]
        candidate = candidate[is_unmerged]
        overlap = count_shared_shingles(probe, candidate)
        is_similar = (
            overlap / (set_sizes[probe] + set_sizes[candidate] - overlap)
            >= rule.threshold
        )
        yield nodes[candidate[is_similar]], nodes[probe[is_similar]]
        nodes[candidate[is_similar]] = nodes[probe[is_similar]]


def verified_links(groups: DataFrame, rule: LineDedupConfig) -> DataFrame:
    """Apply :func:`_find_similar_edges` to rows with a ``probes`` count and ``lines``, an array of (node, text)."""

    def find_batch_edges(batch: pa.RecordBatch) -> Iterator[Edges]:
        line_bytes = pc.binary_length(batch["lines"].flatten().field("line")).to_numpy()
        group_bytes = np.add.reduceat(
            line_bytes,
            counts_to_offsets(batch["lines"].value_lengths().to_numpy())[:-1],
        )
        for rows in slice_by_size(group_bytes, _VERIFY_BATCH_BYTES):
            yield from _find_similar_edges(batch[rows], rule)

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return build_spanning_forest(
            edges for batch in batches for edges in find_batch_edges(batch)
        )

    return groups.mapInArrow(verify_partition, EDGE_SCHEMA)

"""Prefix filtering: use each line's rarest shingles to find candidate pairs of similar lines.

With shingles sorted in one global order, two similar lines overlap so much that their first shared shingle must fall
in a short prefix of both. This holds for any order. Rare shingles sort first so that few lines share a prefix shingle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.arrays import (
    expand_ranges,
    run_start_mask,
    segment_ids,
    slice_batches,
)
from clicktide.llm.line_similarity import LineDedupConfig, shingle_hashes

# Number of most frequent shingles to rank by count and broadcast. All others sort before them, by hash.
RANKED_SHINGLES = 1 << 18

_LEADING_SCHEMA = "line_id long, shingle long, size long, max_partner long"
# Tolerance that prevents rounding errors from dropping a pair exactly at the threshold.
_SLACK = 1e-6


def _most_common_shingles(lines: DataFrame, rule: LineDedupConfig) -> pa.Array:
    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "line"):
            shingles, _ = shingle_hashes(batch["line"], rule)
            yield pa.record_batch(
                list(np.unique(shingles, return_counts=True)), ["shingle", "count"]
            )

    counts = (
        lines.mapInArrow(count_shingles, "shingle long, count long")
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
    )
    ranked = counts.orderBy(F.desc("count"), "shingle").limit(RANKED_SHINGLES)
    return ranked.select("shingle").toArrow()["shingle"].combine_chunks()


def _select_prefix_shingles(
    batch: pa.RecordBatch, common_shingles: pa.Array, rule: LineDedupConfig
) -> pa.RecordBatch:
    shingles, counts = shingle_hashes(batch["line"], rule)
    line_idx = segment_ids(counts)
    frequency_rank = (
        pc.index_in(shingles, common_shingles)
        .fill_null(len(common_shingles))
        .to_numpy()
    )
    shingles = shingles[np.lexsort((shingles, -frequency_rank, line_idx))]
    is_first = run_start_mask(line_idx) | run_start_mask(shingles)
    line_idx = line_idx[is_first]
    shingles = shingles[is_first]
    sizes = np.bincount(line_idx)
    size = sizes[line_idx]
    # Upper bound on the overlap with a line that has none of the preceding shingles.
    max_overlap = size - expand_ranges(0, sizes) + _SLACK
    columns = {
        "line_id": batch["line_id"].take(line_idx),
        "shingle": shingles,
        "size": size,
        "max_partner": (max_overlap / rule.threshold + max_overlap - size).astype(
            np.int64
        ),
    }
    return pa.record_batch(columns).filter(max_overlap >= rule.threshold * size)


def leading_shingles(lines: DataFrame, rule: LineDedupConfig) -> DataFrame:
    """Return the prefix of each ``line_id``: every ``shingle`` that could be the first it shares with a similar line.

    ``lines`` should be materialized. ``size`` is the line's number of distinct shingles, and ``max_partner`` is the
    maximum size of a similar line whose first shared shingle is this one.
    """
    common_shingles_bc = lines.sparkSession.sparkContext.broadcast(
        _most_common_shingles(lines, rule)
    )

    def select_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _select_prefix_shingles(batch, common_shingles_bc.value, rule)
            for batch in slice_batches(batches, "line")
        )

    return lines.mapInArrow(select_prefixes, _LEADING_SCHEMA)

"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. For each hash function, group a document's passages into compact windows by their MinHash value.
2. Pair each window whose MinHash collides with the earliest window that has the same value. A passage repeated in
   a million documents then produces a million pairs rather than a quadratic number.
3. Use an interval join to keep the spans where a passage matches the same source under enough hash functions.
4. In a large corpus, most phrases have appeared before, each in a different document. Combine overlapping windows
   with disjoint sources into *band windows*, and pair each with the earliest passage that has all its MinHashes.
5. Align the texts of each candidate span pair and verify passages by exact Jaccard similarity.
6. The earliest window with a given MinHash may contain only part of a passage. Compare the remaining passages whose
   MinHashes all collide by content hash, so that no exact duplicate is missed.
7. Two passages with the same source may be more similar to each other than to the source. Run an exact search among
   the spans of all documents that share a source, using :mod:`clicktide.llm.passage_variants`.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.columns import sum_or_zero
from clicktide.llm.alignment import PassageDedupConfig, find_similar_passages_batch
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
from clicktide.llm.compact_windows import (
    compact_windows,
    find_overlaps_at_depth,
    find_overlapping_sets,
)
from clicktide.llm.documents import (
    doc_key,
    doc_id_from_key,
    pack_non_text_columns,
    stored,
    valid_utf8_text,
    unpack_row,
    with_struct_fields,
)
from clicktide.llm.earliest import apply_with_earliest
from clicktide.llm.grouping import (
    RecordFactory,
    records_to_table,
    apply_per_partition,
    deserialize_records,
    concat_records,
    estimate_partition_count,
    to_partition_blobs,
)
from clicktide.llm.passage_variants import PASSAGE_SCHEMA, with_variant_passages
from clicktide.llm.spans import remove_spans, merge_intervals
from clicktide.llm.words import Words, hash_ngrams
from clicktide.operators.skew import join_salted
from clicktide.runtime import get_shuffle_partitions

# A window's minimum-length passages begin in ``[start, stop)``, and the last one ends at ``end``.
# The offsets are big-endian so that sorting by the bytes after the key puts the earliest window first.
_WINDOW_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("doc_key", "V12"),
        ("start", ">i4"),
        ("stop", ">i4"),
        ("end", ">i4"),
    ]
)
_SPAN_COLUMNS = ["doc_key", "start", "end"]
_SOURCE_COLUMNS = ["source_key", "source_start", "source_end"]
_PAIRED_SCHEMA = (
    f"{PASSAGE_SCHEMA}, stop int, source_start int, source_stop int, source_end int"
)
# Packing the group id above the offset bits puts all intervals on one axis, with no overlap between groups.
_OFFSET_BITS = 32
# Approximate batch sizes for joining (windows) and verifying (bytes of text), to keep temporary arrays small.
_JOIN_BATCH_SIZE = 1 << 16
_VERIFY_BATCH_BYTES = 1 << 19


def _build_window_records(
    batch: pa.RecordBatch,
    words: Words,
    keys: np.ndarray,
    text_idx: np.ndarray,
    first_words: np.ndarray,
    last_words: np.ndarray,
    rule: PassageDedupConfig,
) -> np.ndarray:
    """Build window records for the passages that begin at word indices ``first_words`` through ``last_words``.

    The batch's ``start`` column gives each text's byte offset within its document.
    """
    first_words = words.bounds[text_idx] + first_words
    last_words = words.bounds[text_idx] + last_words
    shift = (batch["start"].to_numpy() - words.text_starts[:-1])[text_idx]
    records = np.empty(len(keys), _WINDOW_DTYPE)
    records["key"] = keys.view(np.int64)
    records["doc_key"] = deserialize_records(
        batch["doc_key"], _WINDOW_DTYPE["doc_key"]
    ).take(text_idx)
    records["start"] = words.starts[first_words] + shift
    records["stop"] = words.starts[last_words + 1] + shift
    records["end"] = words.ends[last_words + rule.min_words - 1] + shift
    return records


def _generate_minhash_windows(
    batches: Iterator[pa.RecordBatch], rule: PassageDedupConfig
) -> Iterator[np.ndarray]:
    multipliers = odd_multipliers(rule.hashes, rule.seed, np.uint64)
    width = rule.min_shingles
    for batch in slice_batches(batches, "text"):
        words = Words(batch["text"], fold_case=True)
        shingles, counts = hash_ngrams(words.hashed(), words.counts, rule.shingle_words)
        record_chunks = []
        for multiplier, windows in zip(
            multipliers, compact_windows(shingles, counts, width, multipliers)
        ):
            text_idx, left, root, right = windows
            keys = mix_bits(
                shingles[counts_to_offsets(counts)[text_idx] + root] * multiplier
            )
            first_words = np.maximum(left, root - width + 1)
            last_words = np.minimum(root, right - width)
            record_chunks.append(
                _build_window_records(
                    batch, words, keys, text_idx, first_words, last_words, rule
                )
            )
        yield concat_records(record_chunks)


def _generate_content_hash_windows(
    batches: Iterator[pa.RecordBatch], rule: PassageDedupConfig
) -> Iterator[np.ndarray]:
    """Yield one window, keyed by content hash, per minimum-length passage that is not inside a ``removed`` span."""
    for batch in slice_batches(batches, "text"):
        words = Words(batch["text"], fold_case=True)
        keys, counts = hash_ngrams(words.hashed(), words.counts, rule.min_words)
        first_words = expand_ranges(0, counts)
        records = _build_window_records(
            batch, words, keys, segment_ids(counts), first_words, first_words, rule
        )
        row_base = pc.list_parent_indices(batch["removed"]).to_numpy() << _OFFSET_BITS
        starts, ends = merge_intervals(
            *(
                row_base + bound.to_numpy()
                for bound in batch["removed"].flatten().flatten()
            )
        )
        row_base = segment_ids(counts) << _OFFSET_BITS
        removed_up_to = np.concatenate([[0], ends])[
            np.searchsorted(starts, row_base + records["start"], "right")
        ]
        yield records.compress(row_base + records["end"] > removed_up_to)


def _unpack_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        deserialize_records(batch["joint"], _WINDOW_DTYPE)
        for batch in slice_batches(batches, "joint")
    )


def _estimate_max_words(texts: DataFrame) -> float:
    """Estimate an upper bound on the word count, given that a word and its separator take at least two bytes."""
    return (
        texts.agg(sum_or_zero(F.octet_length(F.col("text").cast("string")))).first()[0]
        / 2
    )


def _join_colliding_windows(
    df: DataFrame,
    make_windows: RecordFactory,
    n_windows: float,
    join_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Generate about ``n_windows`` windows and pair each colliding window with the earliest one that has its key.

    Each call to ``join_fn`` receives all paired windows for a subset of the rows in ``df``.
    """

    def join_in_batches(windows: np.ndarray, sources: np.ndarray) -> pa.Table:
        window_table = records_to_table(windows)
        source_table = records_to_table(sources).drop_columns("key")
        names = [
            *_WINDOW_DTYPE.names,
            "source_key",
            "source_start",
            "source_stop",
            "source_end",
        ]
        paired = pa.table(window_table.columns + source_table.columns, names)
        n_batches = len(windows) // _JOIN_BATCH_SIZE + 1
        batch_ids = numbered(window_table["doc_key"].combine_chunks()) % n_batches
        return pa.concat_tables(
            join_fn(paired.take(np.flatnonzero(batch_ids == batch_id)))
            for batch_id in range(n_batches)
        )

    return apply_with_earliest(
        df, make_windows, _WINDOW_DTYPE, n_windows, join_in_batches, schema
    )


def _pack_group_offsets(
    windows: pa.Table, group_ids: np.ndarray, offset_col: str
) -> np.ndarray:
    return (group_ids << _OFFSET_BITS) + windows[offset_col].to_numpy()


def _find_matching_spans(windows: pa.Table, depth: int) -> pa.Table:
    """Merge windows with the same source into spans, keeping those where ``depth`` windows match the same passage."""

    def assign_span_ids(group_ids: np.ndarray, prefix: str) -> np.ndarray:
        starts, ends = (
            _pack_group_offsets(windows, group_ids, f"{prefix}{bound}")
            for bound in ("start", "end")
        )
        return np.searchsorted(merge_intervals(starts, ends)[0], starts, "right")

    def find_groups_at_depth(group_ids: np.ndarray, prefix: str) -> np.ndarray:
        starts, stops = (
            _pack_group_offsets(windows, group_ids, f"{prefix}{bound}")
            for bound in ("start", "stop")
        )
        return group_ids[find_overlaps_at_depth(starts, stops, depth)[0]]

    start_differs = pc.not_equal(windows["start"], windows["source_start"])
    windows = windows.filter(
        pc.or_(pc.not_equal(windows["doc_key"], windows["source_key"]), start_differs)
    )
    doc_idx, source_idx = (
        numbered(windows[name].combine_chunks()) for name in ("doc_key", "source_key")
    )
    span_ids = assign_span_ids(
        assign_span_ids(numbered(doc_idx * len(windows) + source_idx), "source_"), ""
    )
    matched_ids = np.intersect1d(
        find_groups_at_depth(span_ids, ""), find_groups_at_depth(span_ids, "source_")
    )
    aggregations = {"start": "min", "stop": "max", "end": "max"}
    aggregations |= {f"source_{bound}": agg for bound, agg in aggregations.items()}
    return (
        windows.append_column("stretch", pa.array(span_ids))
        .filter(np.isin(span_ids, matched_ids))
        .group_by(["stretch", "doc_key", "source_key"], use_threads=False)
        .aggregate(list(aggregations.items()))
        .rename_columns(
            {f"{bound}_{agg}": bound for bound, agg in aggregations.items()}
        )
        .drop_columns("stretch")
    )


def _build_band_windows(windows: pa.Table, band_size: int) -> pa.Table:
    """Intersect each set of ``band_size`` overlapping windows into a band window, unless their sources also overlap.

    Each document's band windows are serialized into a single ``joint`` value.
    """
    doc_idx, source_idx = (
        numbered(windows[name].combine_chunks()) for name in ("doc_key", "source_key")
    )
    members = find_overlapping_sets(
        _pack_group_offsets(windows, doc_idx, "start"),
        _pack_group_offsets(windows, doc_idx, "stop"),
        band_size,
    )
    source_starts, source_stops = (
        _pack_group_offsets(windows, source_idx, f"source_{bound}")
        for bound in ("start", "stop")
    )
    members = members[
        source_starts[members].max(axis=1) >= source_stops[members].min(axis=1)
    ]
    band_windows = np.empty(len(members), _WINDOW_DTYPE)
    for name, combine in {
        "key": np.add,
        "start": np.maximum,
        "stop": np.minimum,
        "end": np.minimum,
    }.items():
        band_windows[name] = reduce(combine, windows[name].to_numpy()[members.T])
    doc_keys = pc.unique(windows["doc_key"])
    doc_idx = doc_idx[members[:, 0]]
    band_windows["doc_key"] = deserialize_records(
        doc_keys, _WINDOW_DTYPE["doc_key"]
    ).take(doc_idx)
    blobs = to_partition_blobs(band_windows, doc_idx)
    return pa.table(
        {"doc_key": doc_keys.take(blobs["portion"]), "joint": blobs["parcel"]}
    )


def _find_spans_sharing_all_hashes(windows: pa.Table, n_hashes: int) -> pa.Table:
    """Return the merged spans of passages that have a colliding window under every hash function."""
    doc_idx = numbered(windows["doc_key"].combine_chunks())
    starts, stops, ends = (
        _pack_group_offsets(windows, doc_idx, bound)
        for bound in ("start", "stop", "end")
    )
    start_idx, end_idx = find_overlaps_at_depth(starts, stops, n_hashes)
    starts, ends = merge_intervals(starts[start_idx], ends[end_idx])
    doc_keys = pc.unique(windows["doc_key"]).take(starts >> _OFFSET_BITS)
    return pa.table(
        [doc_keys, starts.astype(np.int32), ends.astype(np.int32)], _SPAN_COLUMNS
    )


def _merge_document_spans(stretches: pa.Table) -> pa.Table:
    doc_idx = numbered(stretches["doc_key"].combine_chunks())
    starts, ends = merge_intervals(
        *(_pack_group_offsets(stretches, doc_idx, bound) for bound in ("start", "end"))
    )
    doc_keys = pc.unique(stretches["doc_key"]).take(starts >> _OFFSET_BITS)
    return pa.table(
        [doc_keys, starts.astype(np.int32), ends.astype(np.int32)], _SPAN_COLUMNS
    )


def _apply_by_document(
    windows: DataFrame,
    max_windows: float,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Partition paired windows by document and apply ``func`` to each partition, given at most ``max_windows`` rows."""
    n_partitions = max(
        estimate_partition_count(max_windows * 2 * _WINDOW_DTYPE.itemsize),
        get_shuffle_partitions(windows.sparkSession),
    )
    partitioned = windows.withColumn(
        "portion", F.pmod(F.xxhash64("doc_key"), F.lit(n_partitions))
    )
    return stored(
        apply_per_partition(partitioned, n_partitions, func, schema), "stretches"
    )


def _find_candidate_spans(
    texts: DataFrame, max_words: float, rule: PassageDedupConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the spans matched to a source (possibly in the same document) and those whose MinHashes all collide."""

    def join_windows(windows: pa.Table) -> pa.Table:
        tables = _find_matching_spans(windows, rule.min_matches), _build_band_windows(
            windows, rule.min_matches
        )
        return pa.concat_tables(
            [*tables, _find_spans_sharing_all_hashes(windows, rule.hashes)],
            promote_options="default",
        )

    def merge_matches(matches: pa.Table) -> pa.Table:
        return _find_matching_spans(matches, 1).select(_SPAN_COLUMNS + _SOURCE_COLUMNS)

    make_windows = partial(_generate_minhash_windows, rule=rule)
    n_windows = max_words * rule.windows_per_word
    joined = stored(
        _join_colliding_windows(
            texts,
            make_windows,
            n_windows,
            join_windows,
            f"{_PAIRED_SCHEMA}, joint binary",
        ),
        "joined",
    )
    is_matched = F.col("source_key").isNotNull()
    is_band = F.col("joint").isNotNull()
    band_windows = joined.filter(is_band).select("doc_key", "joint")
    n_windows = (
        band_windows.agg(sum_or_zero(F.octet_length("joint"))).first()[0]
        / _WINDOW_DTYPE.itemsize
    )
    band_matches = _join_colliding_windows(
        band_windows,
        _unpack_windows,
        n_windows,
        partial(_find_matching_spans, depth=1),
        _PAIRED_SCHEMA,
    )
    matches = joined.filter(is_matched).drop("joint").unionByName(band_matches)
    schema = f"{PASSAGE_SCHEMA}, source_start int, source_end int"
    candidates = _apply_by_document(
        matches, joined.count() + n_windows, merge_matches, schema
    )
    return candidates, joined.filter(~is_matched & ~is_band).select(_SPAN_COLUMNS)


def _find_variant_spans(pairs: DataFrame) -> DataFrame:
    """Return the merged spans of documents that share a source, and of the shared sources themselves."""
    links = stored(pairs.select("doc_key", "source_key").distinct(), "links")
    source_counts = (
        links.groupBy("source_key").count().withColumn("is_common", F.col("count") > 1)
    )
    shared_links = join_salted(links, source_counts, "source_key", "count").filter(
        "is_common"
    )
    doc_keys = shared_links.select(
        F.explode(F.array("doc_key", "source_key")).alias("doc_key")
    ).distinct()
    spans = (
        pairs.select(_SPAN_COLUMNS)
        .union(pairs.select(_SOURCE_COLUMNS))
        .distinct()
        .join(doc_keys, "doc_key")
    )
    return _apply_by_document(
        spans,
        pairs.count(),
        _merge_document_spans,
        "doc_key binary, start int, end int",
    )


def _filter_cross_document_matches(windows: pa.Table) -> pa.Table:
    return windows.filter(
        pc.not_equal(windows["doc_key"], windows["source_key"])
    ).select([*_SPAN_COLUMNS, "source_key"])


def _verify_batch(batch: pa.RecordBatch, rule: PassageDedupConfig) -> pa.RecordBatch:
    is_exact_match = pc.equal(batch["text"], batch["source_text"]).to_numpy(
        zero_copy_only=False
    )
    source_texts = batch["source_text"].take(
        pa.array(np.arange(len(batch)), mask=is_exact_match)
    )
    words = Words(pa.concat_arrays([batch["text"], source_texts]), fold_case=True)
    shingles, counts = hash_ngrams(
        mix_bits(words.numbered()[0].view(np.uint64)), words.counts, rule.shingle_words
    )
    passages = find_similar_passages_batch(
        shingles, counts, rule.min_shingles, rule.threshold
    )
    word_spans = [
        (row, start, end + rule.shingle_words - 1) for row, start, end in passages
    ]
    word_spans += [
        (row, 0, words.counts[row]) for row in np.flatnonzero(is_exact_match)
    ]
    rows, starts, ends = np.array(word_spans, np.int64).reshape(-1, 3).T
    shift = batch["start"].to_numpy()[rows] - words.text_starts[rows]
    byte_offsets = (
        words.starts[words.bounds[rows] + starts] + shift,
        words.ends[words.bounds[rows] + ends - 1] + shift,
    )
    columns = [
        batch["doc_key"].take(rows),
        *np.array(byte_offsets, np.int32),
        batch["source_key"].take(rows),
    ]
    return pa.record_batch(columns, [*_SPAN_COLUMNS, "source_key"])


def _verify_batches(
    batches: Iterator[pa.RecordBatch], rule: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).to_numpy() for name in ("text", "source_text")
        )
        yield from (
            _verify_batch(batch[rows], rule)
            for rows in slice_by_size(sizes, _VERIFY_BATCH_BYTES)
        )


def _extract_span_texts(texts: DataFrame, *span_dfs: DataFrame) -> list[DataFrame]:
    """Return each DataFrame's distinct spans with their ``text``, extracted in one pass and materialized once."""
    tagged = (
        df.toDF(*_SPAN_COLUMNS).withColumn("uses", F.lit(1 << i))
        for i, df in enumerate(span_dfs)
    )
    distinct_spans = stored(
        reduce(DataFrame.union, tagged)
        .groupBy(_SPAN_COLUMNS)
        .agg(F.bit_or("uses").alias("uses")),
        "wanted",
    )
    span_text = F.substring(
        "text", F.col("start") + 1, F.col("end") - F.col("start")
    ).alias("text")
    extracted = (
        texts.dropDuplicates(["doc_key"])
        .join(distinct_spans, "doc_key")
        .select(*distinct_spans.columns, span_text)
    )
    span_texts = stored(extracted, "excerpts")
    return [
        span_texts.filter(F.bit_get("uses", F.lit(i)) == 1).drop("uses")
        for i in range(len(span_dfs))
    ]


def find_duplicate_passages(
    docs: DataFrame, rule: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return the verified duplicate passages, which may overlap.

    The columns are ``doc_key``, the byte offsets ``start`` and ``end``, and ``source_key``.
    """
    texts = docs.select(doc_key(), valid_utf8_text().cast("binary").alias("text"))
    pairs, colliding_spans = _find_candidate_spans(
        texts.withColumn("start", F.lit(0)), _estimate_max_words(docs), rule
    )
    candidates = pairs.filter(F.col("doc_key") != F.col("source_key"))
    variants = _find_variant_spans(pairs)

    span_dfs = (
        candidates.select(_SPAN_COLUMNS),
        candidates.select(_SOURCE_COLUMNS),
        colliding_spans,
        variants,
    )
    candidate_texts, source_texts, colliding_spans, variants = _extract_span_texts(
        texts, *span_dfs
    )

    text_pairs = candidates.join(
        source_texts.toDF(*_SOURCE_COLUMNS, "source_text"), _SOURCE_COLUMNS
    ).join(candidate_texts, _SPAN_COLUMNS)
    verified = stored(
        text_pairs.mapInArrow(partial(_verify_batches, rule=rule), PASSAGE_SCHEMA),
        "passages",
    )

    removed = verified.groupBy("doc_key").agg(
        F.collect_list(F.struct("start", "end")).alias("removed")
    )
    overlapping = F.filter(
        "removed",
        lambda span: (span["start"] < F.col("end")) & (span["end"] > F.col("start")),
    )
    is_covered = F.exists(
        "removed",
        lambda span: (span["start"] <= F.col("start")) & (span["end"] >= F.col("end")),
    )
    remainder = (
        colliding_spans.join(removed, "doc_key", "left")
        .filter(~F.coalesce(is_covered, F.lit(False)))
        .select(
            F.xxhash64(*_SPAN_COLUMNS).alias("stretch"),
            "doc_key",
            "start",
            "text",
            overlapping.alias("removed"),
        )
    )
    # The remainder is small. Materialize it so that a few tasks read it, which avoids many nearly empty blobs.
    remainder = stored(remainder, "remainder")
    make_windows = partial(_generate_content_hash_windows, rule=rule)
    exact_matches = _join_colliding_windows(
        remainder,
        make_windows,
        _estimate_max_words(remainder),
        _filter_cross_document_matches,
        PASSAGE_SCHEMA,
    )
    passages = verified.union(stored(exact_matches, "exact-passages"))
    return with_variant_passages(passages, variants, rule)


def drop_duplicate_passages(
    docs: DataFrame, rule: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove passages from each row's ``text`` that duplicate a document with a lower id.

    ``n_removed_words`` and the merged ``spans`` describe what was removed, and ``source_doc_ids`` lists the documents
    it first appeared in. Words are split on whitespace and compared after ASCII lowercasing. Every removed passage
    satisfies ``rule``, and no run of ``min_words`` consecutive input words remains in two documents. Duplicates
    within a document are kept.

    Null, empty and short texts are returned unchanged. Null ids sort last, and ties are broken by a hash of the text.
    Rows with the same id and text count as one document and all get the same result. Other columns are passed
    through unless their names collide with an output column. Empty input returns no rows.
    """
    duplicates_by_doc = (
        find_duplicate_passages(docs, rule)
        .groupBy("doc_key")
        .agg(
            F.collect_list(F.struct("start", "end")).alias("spans"),
            F.sort_array(F.collect_set(doc_id_from_key("source_key"))).alias(
                "source_doc_ids"
            ),
        )
    )
    docs_with_spans = docs.select(
        pack_non_text_columns(docs), doc_key(), valid_utf8_text()
    ).join(duplicates_by_doc, "doc_key", "left")
    source_doc_ids = F.coalesce("source_doc_ids", F.array().cast("array<long>")).alias(
        "source_doc_ids"
    )
    deduplicated = with_struct_fields(
        docs_with_spans, remove_spans(F.col("text"), F.col("spans"))
    )
    return unpack_row(deduplicated, "n_removed_words", "spans", source_doc_ids, "text")

"""Detect benchmark passages in training documents, so that a model is not evaluated on its training data.

Each task splits its documents into shards, builds a word-level FM-index for each shard, and searches it for every
benchmark window (word n-gram). The documents are not shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.arrays import (
    to_list_array,
    expand_ranges,
    counts_to_offsets,
    segment_ids,
    make_text_udf,
)
from clicktide.llm.documents import stored, valid_utf8_text, with_struct_fields
from clicktide.llm.fm_index import FMIndex
from clicktide.llm.spans import SPANS_TYPE, remove_spans, merge_intervals
from clicktide.llm.words import Words

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD = 0.05
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 16 << 20

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_OVERLAP_TYPE = f"struct<n_words:long,n_hit:long,item_ids:array<string>,spans:{SPANS_TYPE},contaminated:boolean>"
# Sentinel symbols for the end of a text and for words missing from the shard. Word symbols start at 1.
_TEXT_END, _ABSENT = 0, -1


class _BenchmarkWindows(NamedTuple):
    """Sliding windows over a block of benchmark items, stored as ranges into a single array of word IDs."""

    vocabulary: pa.Array
    numbers: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    first_of_item: np.ndarray
    item_ids: list[str | None]


def _build_windows(
    items: list[tuple[str | None, str]], window_words: int
) -> _BenchmarkWindows:
    words = Words(
        pa.array([text for _, text in items], pa.string()), SEPARATORS, fold_case=True
    )
    word_ids, vocabulary = words.numbered()
    lengths = np.minimum(words.counts, window_words)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    arrays = (
        word_ids,
        expand_ranges(words.bounds[:-1], counts),
        np.repeat(lengths, counts),
    )
    item_ids = [item_id for item_id, _ in items]
    return _BenchmarkWindows(
        vocabulary,
        *(array.astype(np.int32) for array in arrays),
        counts_to_offsets(counts),
        item_ids,
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield the distinct items in one or more blocks. Only a single-item block can exceed ``block_bytes``."""
    items_df = (
        benchmark.select(F.col("item_id").cast("string"), valid_utf8_text())
        .filter(F.col("text") != "")
        .distinct()
    )
    block, buffered_bytes = [], 0
    for item_id, text in items_df.toLocalIterator():
        item_bytes = len(f"{item_id}{text}".encode())
        if block and buffered_bytes + item_bytes > block_bytes:
            yield block
            block, buffered_bytes = [], 0
        block.append((item_id, text))
        buffered_bytes += item_bytes
    yield block


def _occurrences(
    words: Words, windows: _BenchmarkWindows
) -> tuple[np.ndarray, np.ndarray, dict[int, set]]:
    """Return the first and last word index of each window match in a shard, and the matched item IDs per text."""
    word_ids, vocabulary = words.numbered()
    index = FMIndex(np.insert(word_ids + 1, words.bounds[1:], _TEXT_END))
    symbols = (
        pc.add(pc.index_in(windows.vocabulary, vocabulary), 1)
        .fill_null(_ABSENT)
        .to_numpy()
    )
    matches, first_rows, row_counts = index.search(
        symbols[windows.numbers], windows.starts, windows.lengths
    )

    # Identical windows match the same index rows, so deduplicate them and locate each phrase once.
    match_ranges = np.column_stack([first_rows, row_counts, windows.lengths[matches]])
    phrases, match_to_phrase = np.unique(match_ranges, axis=0, return_inverse=True)
    first_rows, row_counts, lengths = phrases.T
    positions = index.locate(expand_ranges(first_rows, row_counts))
    phrase_ids = segment_ids(row_counts)
    text_ids = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), positions, "right")
        - 1
    )

    items_by_phrase = defaultdict(set)
    items_by_text = defaultdict(set)
    for phrase_id, item_idx in zip(
        match_to_phrase.ravel(),
        np.searchsorted(windows.first_of_item, matches, "right") - 1,
    ):
        items_by_phrase[phrase_id].add(windows.item_ids[item_idx])
    for pair_key in np.unique(text_ids * len(phrases) + phrase_ids).tolist():
        text_id, phrase_id = divmod(pair_key, len(phrases))
        items_by_text[text_id] |= items_by_phrase[phrase_id]
    first_words = positions - text_ids
    return first_words, first_words + lengths[phrase_ids] - 1, items_by_text


def _compute_shard_overlap(
    texts: pa.Array,
    previous: pa.StructArray,
    windows: _BenchmarkWindows,
    threshold: float,
) -> pa.Array:
    """Search one shard and merge its matches with the ``previous`` result from earlier benchmark blocks."""
    words = Words(texts, SEPARATORS, fold_case=True)
    first_words, last_words, items_by_text = _occurrences(words, windows)

    prev_spans = pc.struct_field(previous, "spans")
    text_offsets = words.text_starts[pc.list_parent_indices(prev_spans).to_numpy()]
    prev_starts, prev_ends = (
        text_offsets + bound.to_numpy() for bound in prev_spans.flatten().flatten()
    )
    first_words = np.concatenate(
        [first_words, np.searchsorted(words.starts, prev_starts)]
    )
    last_words = np.concatenate([last_words, np.searchsorted(words.ends, prev_ends)])

    # Offset by the text index to leave a gap between texts, so spans never merge across a text boundary.
    text_ids = np.searchsorted(words.bounds, first_words, "right") - 1
    starts, ends = merge_intervals(first_words + text_ids, last_words + 1 + text_ids)
    text_ids = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), starts, "right")
        - 1
    )
    bounds = (
        np.stack([words.starts[starts - text_ids], words.ends[ends - 1 - text_ids]])
        - words.text_starts[text_ids]
    )
    spans = pa.StructArray.from_arrays(list(bounds.astype(np.int32)), ["start", "end"])
    n_hit = np.bincount(text_ids, ends - starts, len(texts)).astype(np.int64)
    prev_item_ids = pc.struct_field(previous, "item_ids").to_pylist()
    item_ids = [
        sorted(items_by_text[text_id].union(ids or ()) - {None})
        for text_id, ids in enumerate(prev_item_ids)
    ]
    fields = {
        "n_words": words.counts,
        "n_hit": n_hit,
        "item_ids": pa.array(item_ids, pa.list_(pa.string())),
        "spans": to_list_array(spans, np.bincount(text_ids, minlength=len(texts))),
        "contaminated": (n_hit > 0)
        & (n_hit / np.maximum(words.counts, 1) >= threshold),
    }
    return pa.record_batch(fields).to_struct_array()


def _search_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    contaminated_share: float = CONTAMINATION_THRESHOLD,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, Column]:
    """Return the documents packed into a ``row`` struct, and a column for their overlap with the full benchmark."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")

    def build_overlap_column(windows: Broadcast) -> Column:
        def compute_overlap(texts: pa.Array, previous: pa.Array) -> pa.Array:
            return _compute_shard_overlap(
                texts, previous, _BenchmarkWindows(*windows.value), contaminated_share
            )

        return make_text_udf(compute_overlap, _OVERLAP_TYPE, shard_bytes)(
            valid_utf8_text("row.text"), "earlier"
        )

    packed_df = docs.select(
        F.struct("*").alias("row"), F.lit(None).cast(_OVERLAP_TYPE).alias("earlier")
    )
    overlap = None
    for items in _iter_benchmark_blocks(benchmark, block_bytes):
        if overlap is not None:
            packed_df = stored(packed_df.withColumn("earlier", overlap), "overlap")
        overlap = build_overlap_column(
            docs.sparkSession.sparkContext.broadcast(
                tuple(_build_windows(items, window_words))
            )
        )
    return packed_df, overlap


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Compute each document's overlap with the ``text`` of the benchmark items, identified by ``item_id``.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with only A-Z lowercased. A *window* is any
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. The result has ``doc_id`` and:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a matching window;
    - ``item_ids``: the IDs of the items with a matching window, sorted as strings;
    - ``spans``: the merged runs of matched words, in the format described in :mod:`~clicktide.llm.spans`;
    - ``contaminated``: true if there is a match and ``n_hit / n_words`` is at least ``contaminated_share``.

    Each index covers ``shard_bytes`` of text, or a single larger document. The benchmark is broadcast in blocks of
    ``block_bytes`` of text, and each additional block costs another pass over the documents. Neither setting affects
    the result.

    In both inputs, null and empty texts have no words. Items with a null ID still match but are not listed, and
    items that share an ID are listed once. Every row of ``docs`` produces a result, including duplicates and null
    IDs. Other columns are ignored. An empty benchmark matches nothing, and empty ``docs`` gives an empty result.
    """
    packed_df, overlap = _search_benchmark(
        docs.select("doc_id", "text"), benchmark, **options
    )
    overlap_columns = "n_words", "n_hit", "item_ids", "spans", "contaminated"
    return with_struct_fields(packed_df, overlap).select("row.doc_id", *overlap_columns)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, cut_lesser_hits: bool = False, **options
) -> DataFrame:
    """Drop the rows that :func:`compute_benchmark_overlap` flags as contaminated.

    All input columns are preserved, regardless of their names. The remaining texts are unchanged unless
    ``cut_lesser_hits`` is set, in which case their matched words are removed.
    """
    packed_df, overlap = _search_benchmark(docs, benchmark, **options)
    clean_df = with_struct_fields(packed_df, overlap).filter(~F.col("contaminated"))
    if cut_lesser_hits:
        clean_text = remove_spans(valid_utf8_text("row.text"), F.col("spans"))["text"]
        clean_df = clean_df.withColumn(
            "row", F.col("row").withField("text", clean_text)
        )
    return clean_df.select("row.*")

"""Exact similarity search among excerpts that are variants of each other, such as texts generated from one template.

1. Count the shingles shared between excerpts. Excerpts that differ only in their unique shingles are equally
   similar to all others, so only the earliest is kept as a source.
2. Select *probe shingles* (the ``leads`` column) for each excerpt that could still lose a word: enough of its rarest
   shingles that a source with none of them falls below the threshold. Shingles outside every candidate passage
   containing such a word are excluded.
3. Compare each excerpt with the earliest source containing each probe, which resolves most excerpts.
4. Compare the rest with all earlier sources containing their probes, in blocks of bounded size. Each probe maps to
   a *search group*, so the many excerpts with a common line share one copy of each source that contains it.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.columns import sum_or_zero
from clicktide.llm.alignment import PassageDedupConfig, find_similar_passages
from clicktide.llm.arrays import (
    expand_ranges,
    argsort_hashes,
    counts_to_offsets,
    run_start_mask,
    segment_ids,
    rank_hashes,
    mix_bits,
    slice_batches,
)
from clicktide.llm.documents import stored
from clicktide.llm.earliest import find_earliest_indices
from clicktide.llm.exchange import Exchange
from clicktide.llm.grouping import (
    PARCEL_SCHEMA,
    PORTIONS_PER_TASK,
    apply_per_partition,
    salt_by_key,
    deserialize_records,
    serialize_records,
    count_serialized_records,
    estimate_task_count,
)
from clicktide.llm.words import Words, hash_ngrams
from clicktide.runtime import get_shuffle_partitions

# Approximate maximum number of shingles per block, applied separately to excerpts and to their sources.
BLOCK_SHINGLES = 1 << 15
# All excerpts in a search group need the same sources, so larger blocks reduce replication of both.
VENUE_SHINGLES = 1 << 19
# Size of the source-by-shingle matrix, which limits how many sources are compared with an excerpt at once.
MATRIX_CELLS = 1 << 19

PASSAGE_SCHEMA = "doc_key binary, start int, end int, source_key binary"

_PASSAGE = pa.struct(
    {
        "doc_key": pa.binary(),
        "start": pa.int32(),
        "end": pa.int32(),
        "source_key": pa.binary(),
    }
)
_TALLY = np.dtype(
    [("key", "<i8"), ("earliest", "S12"), ("count", "<i8"), ("portion", "<i4")]
)
_ENQUIRY = np.dtype([("key", "<i8"), ("portion", "<i8")])
# ``keys`` and ``known`` are serialized as ``_KEY``, and ``places`` as ``_PLACE``.
_OUTLINE_SCHEMA = "doc_key binary, start int, keys binary, places binary, repeats boolean, known binary, commonest long"
_KEY, _PLACE = np.dtype("<i8"), np.dtype("<i4")
_EXCERPT = ["doc_key", "start"]
# Scores are fixed-point integers with this many units per shingle, rounded so that a pair at the threshold is kept.
_UNITS = 1 << 16
_NO_SCORE = np.iinfo(np.int64).min
# Number of pruning steps over the rarest shingles. More steps take longer and leave fewer unnecessary probes.
_SIFTINGS = 8


class _Excerpt(NamedTuple):
    """An excerpt's shingles, plus each word's byte range in the document and whether the word is kept.

    Shingles are dictionary-encoded: ``numbers`` holds indices into the ``distinct`` hashes. Repeats of a shingle
    that follow each other within the minimum passage length form a *chain*.
    """

    distinct: np.ndarray
    numbers: np.ndarray
    opens_chain: np.ndarray
    closes_chain: np.ndarray
    in_first_chain: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    kept: np.ndarray


class _SearchBlock:
    """One block's query excerpts (``searched``) and sorted ``sources``, with an inverted index of source shingles."""

    def __init__(self, block: pa.Table):
        self.searched = _to_sorted_batch(block.filter(block["text"].is_valid()))
        self.sources = _to_sorted_batch(block.filter(block["text"].is_null()))
        keys = deserialize_records(self.sources["keys"], _KEY)
        self._sizes = count_serialized_records(self.sources["keys"], _KEY)
        self._places, self._offsets = deserialize_records(
            self.sources["places"], _PLACE
        ), counts_to_offsets(self._sizes)
        order = argsort_hashes(keys)
        is_run_start = run_start_mask(keys[order])
        self._firsts = np.flatnonzero(is_run_start)
        self._entry_at = np.empty(len(keys), np.int64)
        self._entry_at[order] = np.cumsum(is_run_start) - 1
        self._keys, self._holders = (
            keys[order[self._firsts]],
            segment_ids(self._sizes)[order],
        )
        self._counts = np.diff(self._firsts, append=len(keys))
        self._holder_hashes = np.add.reduceat(
            mix_bits(self._holders.astype(np.uint64) + 1), self._firsts
        )
        self._repeats = self.sources["repeats"].to_numpy(zero_copy_only=False)
        self._columns = np.full(len(self._keys), -1)
        self.doc_keys = self.sources["doc_key"].to_pylist()

    def _entries(self, keys: np.ndarray) -> np.ndarray:
        entries = self._keys.searchsorted(keys) % len(self._keys)
        return entries[self._keys[entries] == keys]

    def _holding(self, entries: np.ndarray) -> np.ndarray:
        return self._holders[
            expand_ranges(self._firsts[entries], self._counts[entries])
        ]

    def _hold_any(self, keys: pa.ListScalar) -> np.ndarray:
        return (
            np.bincount(
                self._holding(self._entries(keys.values.to_numpy())),
                minlength=len(self.sources),
            )
            > 0
        )

    def meetings(
        self, rule: PassageDedupConfig
    ) -> Iterator[tuple[bytes, _Excerpt, np.ndarray]]:
        """Yield each excerpt with its document key and the row indices of its candidate sources.

        Candidates come from earlier documents and contain a probe from ``leads`` but none from ``elsewhere``.
        """
        columns = (
            self.searched["doc_key"].to_pylist(),
            self.searched["leads"],
            self.searched["elsewhere"],
        )
        for doc_key, probes, other_group_probes, excerpt in zip(
            *columns, _iter_excerpts(self.searched, rule)
        ):
            candidates = np.flatnonzero(
                self._hold_any(probes) & ~self._hold_any(other_group_probes)
            )
            yield doc_key, excerpt, candidates[
                candidates < bisect_left(self.doc_keys, doc_key)
            ]

    def overlaps(self, excerpt: _Excerpt) -> np.ndarray:
        """Hash the set of shingles that each source shares with the excerpt.

        Only one shingle is looked up per distinct posting list.
        """
        entries = self._entries(excerpt.distinct)
        entries = entries[np.unique(self._holder_hashes[entries], return_index=True)[1]]
        hashes = np.zeros(len(self.sources), np.int64)
        np.add.at(
            hashes,
            self._holding(entries),
            self._keys[entries].repeat(self._counts[entries]),
        )
        return hashes

    def shingles(self, row: int) -> np.ndarray:
        """Return a source's shingles, using the position as a placeholder for any that no other excerpt has."""
        source_slice = slice(*self._offsets[row : row + 2])
        shingles = np.arange(self._places[source_slice][-1] + 1, dtype=np.int64)
        shingles[self._places[source_slice]] = self._keys[self._entry_at[source_slice]]
        return shingles

    def laid_against(
        self, excerpt: _Excerpt, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build the ``shared`` and ``skipped`` matrices for :func:`_may_remove_words`.

        ``skipped`` is zero for sources that repeat or reorder shingles.
        """
        entries = self._keys.searchsorted(excerpt.distinct) % len(self._keys)
        shingle_ids = np.flatnonzero(self._keys[entries] == excerpt.distinct)
        flat_indices = expand_ranges(self._offsets[rows], self._sizes[rows])
        # Shingles missing from the excerpt are all written to an unused last column.
        positions = np.full((len(rows), len(excerpt.distinct) + 1), -1, np.int32)
        self._columns[entries[shingle_ids]] = shingle_ids
        positions[
            segment_ids(self._sizes[rows]), self._columns[self._entry_at[flat_indices]]
        ] = self._places[flat_indices]
        self._columns[entries[shingle_ids]] = -1
        positions = positions.take(excerpt.numbers, axis=1)
        shared = positions >= 0
        steps = np.diff(np.maximum.accumulate(positions, axis=1), axis=1, prepend=-1)
        is_irregular = (shared & (steps == 0)).any(axis=1) | self._repeats[rows]
        return shared, (steps - 1) * (shared & ~is_irregular[:, None])


def _batch_source_rows(excerpt: _Excerpt, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Split source ``rows`` into batches small enough to compare with the excerpt at once."""
    batch_size = max(MATRIX_CELLS // len(excerpt.numbers), 1)
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )


def _shingle_batch(
    batch: pa.RecordBatch, rule: PassageDedupConfig
) -> tuple[Words, np.ndarray, np.ndarray]:
    words = Words(batch["text"], fold_case=True)
    keys, counts = hash_ngrams(words.hashed(), words.counts, rule.shingle_words)
    return words, keys.view(np.int64), counts


def _to_sorted_batch(rows: pa.Table) -> pa.RecordBatch:
    (batch,) = (
        rows.sort_by([(name, "ascending") for name in _EXCERPT])
        .combine_chunks()
        .to_batches()
    )
    return batch


def _doc_keys(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["doc_key"].to_pylist()), _TALLY["earliest"])


def _count_shingles(
    texts: pa.Table, exchange: Exchange, rule: PassageDedupConfig
) -> pa.Table:
    """Count the shingles in one partition of texts and route the partial counts by key."""
    batch = _to_sorted_batch(texts)
    _, keys, counts = _shingle_batch(batch, rule)
    order = argsort_hashes(keys)
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    partial_counts = np.empty(len(run_starts), _TALLY)
    partial_counts["key"], partial_counts["count"] = keys[order[run_starts]], np.diff(
        run_starts, append=len(keys)
    )
    partial_counts["earliest"] = _doc_keys(batch).take(
        segment_ids(counts)[order[run_starts]]
    )
    partial_counts["portion"] = partition_id = batch["portion"][0].as_py()
    return exchange.send(partial_counts, partition_id, "key")


def _totals(serialized_counts: pa.Table, exchange: Exchange) -> pa.Table:
    """Sum the partial counts per key and send totals above one back to the originating partitions."""
    counts = deserialize_records(serialized_counts["parcel"], _TALLY)
    counts = counts.take(argsort_hashes(counts["key"]))
    is_run_start = run_start_mask(counts["key"])
    counts["count"] = np.add.reduceat(counts["count"], np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]
    shared = counts.compress(counts["count"] > 1)
    shared["earliest"] = shared["earliest"][find_earliest_indices(shared)]
    return exchange.send(shared, serialized_counts["portion"][0].as_py(), "portion")


def _build_partition_profiles(portion: pa.Table, rule: PassageDedupConfig) -> pa.Table:
    """Build shingle profiles for one partition's texts from the global counts sent back to it."""
    batch = _to_sorted_batch(portion.filter(portion["text"].is_valid()))
    totals = deserialize_records(portion["parcel"], _TALLY)
    order = argsort_hashes(totals["key"])
    totals = totals.take(
        order[
            np.sort(totals["count"][order] * len(order) + np.arange(len(order)))
            % len(order)
        ]
    )
    _, keys, counts = _shingle_batch(batch, rule)
    ranks = pc.index_in(keys, pa.array(totals["key"])).fill_null(-1).to_numpy()
    rows, positions, ranks = (
        values[ranks >= 0]
        for values in (segment_ids(counts), expand_ranges(0, counts), ranks)
    )
    sizes = np.bincount(rows, minlength=len(batch))
    is_known = totals["earliest"].take(ranks) < _doc_keys(batch).take(rows)
    packed_keys = np.sort((rows * len(totals) + ranks) * 2 + is_known)
    is_first = run_start_mask(packed_keys)
    known_rows, known_ranks = np.divmod(
        packed_keys[is_first & (packed_keys & 1 == 1)] >> 1, len(totals)
    )
    known = totals["key"][known_ranks]
    known_sizes = np.bincount(known_rows, minlength=len(batch))
    profiles = {
        "keys": serialize_records(totals["key"][ranks], sizes),
        "places": serialize_records(
            (positions - positions[counts_to_offsets(sizes)[rows]]).astype(_PLACE),
            sizes,
        ),
        "repeats": np.bincount(rows[~is_first], minlength=len(batch)) > 0,
        "known": serialize_records(known, known_sizes),
        "commonest": np.append(0, known)[known_sizes.cumsum()] * (known_sizes > 0),
    }
    return pa.table({name: batch[name] for name in _EXCERPT} | profiles).filter(
        sizes > 0
    )


def _mark_repeat_chains(
    order: np.ndarray, is_first: np.ndarray, window_size: int
) -> np.ndarray:
    """Return masks for whether each shingle starts a chain, ends a chain, and is in that shingle's first chain.

    ``order`` is a stable argsort of the shingles, and ``is_first`` marks the start of each run in that order.
    """
    chains = np.ones((3, len(order)), bool)
    if not is_first.all():
        is_start = np.append(is_first, True)
        is_start[1:-1] |= order[1:] - order[:-1] >= window_size
        chains[:, order] = (
            is_start[:-1],
            is_start[1:],
            is_first[is_start[:-1]][is_start[:-1].cumsum() - 1],
        )
    return chains


def _iter_excerpts(
    batch: pa.RecordBatch, rule: PassageDedupConfig
) -> Iterator[_Excerpt]:
    words, keys, counts = _shingle_batch(batch, rule)
    offsets = counts_to_offsets(counts)
    shifts = batch["start"].to_numpy() - words.text_starts[:-1]
    for row, removed in enumerate(batch["removed"].to_pylist()):
        shingles = keys[offsets[row] : offsets[row + 1]]
        shingle_ids, order, is_first = rank_hashes(shingles)
        word_slice = slice(*words.bounds[row : row + 2])
        starts = words.starts[word_slice] + shifts[row]
        ends = words.ends[word_slice] + shifts[row]
        keep_mask = np.ones(len(starts), bool)
        for span in removed or ():
            keep_mask[
                starts.searchsorted(span["start"]) : starts.searchsorted(span["end"])
            ] = False
        chains = _mark_repeat_chains(order, is_first, rule.min_shingles)
        yield _Excerpt(
            shingles[order[is_first]], shingle_ids, *chains, starts, ends, keep_mask
        )


def _compute_running_scores(
    excerpt: _Excerpt,
    shared: np.ndarray,
    rule: PassageDedupConfig,
    skipped: np.ndarray | int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``shared``, return the running score before each shingle and the best score at or after it.

    ``skipped`` counts the source-only shingles just before each shared one. A passage reaches the threshold only if
    its score at the end is at least the score before its start. Each chain it overlaps counts once, except that an
    unshared shingle's later chains are ignored, so scores are upper bounds. A gap too long for the aligner to bridge
    gets a prohibitive penalty.
    """
    positions = np.arange(len(excerpt.numbers))
    shingle_cost = int(rule.threshold * _UNITS)
    scores = np.where(
        shared, _UNITS - shingle_cost, -shingle_cost * excerpt.in_first_chain
    )
    gap = positions - np.maximum.accumulate(shared * positions, axis=1)
    penalties = np.where(
        gap == rule.min_shingles // 2 + 1,
        _UNITS * len(positions),
        shingle_cost * skipped,
    )
    if len(excerpt.distinct) == len(positions):
        running = (scores - penalties).cumsum(axis=1)
        before = running - scores
    else:
        end_scores = scores * excerpt.closes_chain
        running = (scores * excerpt.opens_chain - penalties).cumsum(axis=1)
        before = (end_scores - penalties).cumsum(axis=1) - end_scores
    return (
        before,
        np.maximum.accumulate(np.where(shared, running, _NO_SCORE)[:, ::-1], axis=1)[
            :, ::-1
        ],
    )


def _candidate_start_mask(
    excerpt: _Excerpt,
    shared: np.ndarray,
    before: np.ndarray,
    suffix_max: np.ndarray,
    rule: PassageDedupConfig,
) -> np.ndarray:
    """Mark the shingles that start a passage with a kept word and a high enough score.

    The mask only extends to the last position where such a passage fits.
    """
    starts = np.arange(len(excerpt.kept))
    next_kept = np.minimum.accumulate(
        np.where(excerpt.kept, starts, len(starts))[::-1]
    )[::-1]
    min_ends = np.maximum(
        starts + (rule.min_shingles - 1), next_kept - (rule.shingle_words - 1)
    )
    num_starts = min_ends.searchsorted(len(excerpt.numbers))
    return (
        suffix_max.take(min_ends[:num_starts], axis=1) >= before[:, :num_starts]
    ) & shared[:, :num_starts]


def _may_remove_words(
    excerpt: _Excerpt,
    shared: np.ndarray,
    rule: PassageDedupConfig,
    skipped: np.ndarray | int = 0,
) -> np.ndarray:
    """For each row of ``shared``, check whether a source with those shingles could match a passage with a kept word."""
    return _candidate_start_mask(
        excerpt, shared, *_compute_running_scores(excerpt, shared, rule, skipped), rule
    ).any(axis=1)


def _candidate_coverage_mask(
    excerpt: _Excerpt, shared: np.ndarray, rule: PassageDedupConfig
) -> np.ndarray:
    """For each row of ``shared``, mark the shared shingles in passages that satisfy :func:`_may_remove_words`."""
    before, suffix_max = _compute_running_scores(excerpt, shared, rule)
    starts = _candidate_start_mask(excerpt, shared, before, suffix_max, rule).nonzero()
    start_scores = np.full(shared.shape, np.iinfo(np.int64).max)
    start_scores[starts] = before[starts]
    return shared & (suffix_max >= np.minimum.accumulate(start_scores, axis=1))


def _select_probe_shingles(
    excerpt: _Excerpt, known: np.ndarray, rule: PassageDedupConfig
) -> np.ndarray:
    """Select the ``known`` shingles that could be the rarest shared shingle of a passage that removes another word."""
    ranks = np.full(len(excerpt.distinct), -1)
    ranks[excerpt.distinct.searchsorted(known)] = np.arange(len(known))
    ranks = ranks[None, excerpt.numbers]

    def is_sufficient_prefix(length: int) -> bool:
        return not _may_remove_words(excerpt, ranks >= length, rule)[0]

    if is_sufficient_prefix(0):
        return known[:0]
    prefix_length = bisect_left(range(len(known)), True, key=is_sufficient_prefix)
    probe_ranks = []
    edges = np.unique(np.arange(_SIFTINGS + 1) * prefix_length // _SIFTINGS)
    for steps in _batch_source_rows(excerpt, np.arange(len(edges) - 1)):
        is_probe = _candidate_coverage_mask(
            excerpt, ranks >= edges[steps, None], rule
        ) & (ranks < edges[steps + 1, None])
        probe_ranks.append(ranks[0, is_probe.any(axis=0)])
    return known[np.unique(np.concatenate(probe_ranks))]


def _find_additional_passages(
    block: _SearchBlock, excerpt: _Excerpt, rows: np.ndarray, rule: PassageDedupConfig
) -> Iterator[tuple]:
    """Verify, in order, the sources that could still remove a word. Yield each passage that does, with its source."""
    shared, skipped = block.laid_against(excerpt, rows)
    pending = np.flatnonzero(_may_remove_words(excerpt, shared, rule, skipped))
    excerpt_shingles = excerpt.distinct[excerpt.numbers]
    while len(pending):
        row, pending = rows[pending[0]], pending[1:]
        for start, end in find_similar_passages(
            excerpt_shingles, block.shingles(row), rule.min_shingles, rule.threshold
        ):
            end += rule.shingle_words - 1
            if excerpt.kept[start:end].any():
                excerpt.kept[start:end] = False
                pending = pending[
                    _may_remove_words(excerpt, shared[pending], rule, skipped[pending])
                ]
                yield excerpt.starts[start], excerpt.ends[end - 1], block.doc_keys[row]


def _prune_sources(
    block: _SearchBlock,
    excerpt: _Excerpt,
    candidates: np.ndarray,
    rule: PassageDedupConfig,
) -> np.ndarray:
    """Prune candidate sources. If many share the same shingles with the excerpt, one check can rule them all out."""
    _, representatives, group_ids = np.unique(
        block.overlaps(excerpt)[candidates], return_index=True, return_inverse=True
    )
    if 2 * len(representatives) >= len(candidates):
        return candidates
    shared_masks = (
        block.laid_against(excerpt, rows)[0]
        for rows in _batch_source_rows(excerpt, candidates[representatives])
    )
    return candidates[
        np.concatenate(
            [_may_remove_words(excerpt, shared, rule) for shared in shared_masks]
        )[group_ids]
    ]


def _search_block(rows: pa.Table, rule: PassageDedupConfig) -> pa.Table:
    block, matches = _SearchBlock(rows), []
    for doc_key, excerpt, candidates in block.meetings(rule):
        for sources in _batch_source_rows(
            excerpt,
            (
                _prune_sources(block, excerpt, candidates, rule)
                if len(candidates) > 2
                else candidates
            ),
        ):
            matches += [
                (doc_key, *passage)
                for passage in _find_additional_passages(block, excerpt, sources, rule)
            ]
    return pa.Table.from_struct_array(pa.array(matches, _PASSAGE))


def _keep_first_removals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the passages ``found`` in each excerpt's document that are the first to remove a word of that excerpt."""

    def try_remove_span(remaining_text: bytearray, offset: int, span: dict) -> bool:
        span_slice = slice(max(span["start"] - offset, 0), max(span["end"] - offset, 0))
        removed_text = remaining_text[span_slice]
        remaining_text[span_slice] = b" " * len(removed_text)
        return bool(removed_text.strip())

    for batch in slice_batches(batches, "text"):
        removals = []
        for row in batch.to_pylist():
            try_remove = partial(try_remove_span, bytearray(row["text"]), row["start"])
            for span in row["removed"] or ():
                try_remove(span)
            removals += [
                {"doc_key": row["doc_key"], **span}
                for span in row["found"]
                if try_remove(span)
            ]
        yield pa.RecordBatch.from_struct_array(pa.array(removals, _PASSAGE))


def _with_removed_passages(excerpts: DataFrame, passages: DataFrame) -> DataFrame:
    """Add the passages ``removed`` from each excerpt and an ``is_gone`` flag for fully removed excerpts."""
    spans = passages.groupBy("doc_key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("removed")
    )
    overlapping = F.filter(
        "removed",
        lambda span: (span["start"] < F.col("end")) & (span["end"] > F.col("start")),
    )
    covered_end = F.aggregate(
        "removed",
        "start",
        lambda end, span: F.greatest(end, F.when(span["start"] <= end, span["end"])),
    )
    annotated = excerpts.join(spans, "doc_key", "left").withColumn(
        "removed", overlapping
    )
    return annotated.withColumn(
        "is_gone", F.coalesce(covered_end >= F.col("end"), F.lit(False))
    )


def _build_shingle_profiles(excerpts: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    """Build each excerpt's shingle profile.

    A profile holds the shared shingles (``keys``), their positions (``places``), and the shingles seen in earlier
    documents (``known``), rarest first. Counts are pre-aggregated per partition and shuffled in serialized batches,
    so a key reaches its task at most once per partition, however many excerpts contain it.
    """
    earliest = excerpts.groupBy("text").agg(
        F.min(F.struct(*_EXCERPT, "is_gone")).alias("first")
    )
    fully_removed = earliest.select("first.*", "text").filter("is_gone")
    texts = fully_removed.union(
        excerpts.filter(~F.col("is_gone")).select(fully_removed.columns)
    )
    max_words = excerpts.agg(sum_or_zero(F.col("end") - F.col("start"))).first()[0] / 2
    exchange = Exchange.sized_for(max_words * _TALLY.itemsize)
    num_partitions = exchange.portions
    texts = texts.select(
        F.pmod(F.xxhash64(*_EXCERPT), F.lit(num_partitions)).alias("portion"),
        *_EXCERPT,
        "text"
    )

    partial_counts = apply_per_partition(
        texts,
        num_partitions,
        lambda rows: _count_shingles(rows, exchange, rule),
        PARCEL_SCHEMA,
    )
    partial_counts = exchange.delivered(partial_counts, _TALLY, "key")
    totals = apply_per_partition(
        partial_counts,
        num_partitions,
        lambda rows: _totals(rows, exchange),
        PARCEL_SCHEMA,
    )
    combined = texts.unionByName(
        exchange.delivered(totals, _TALLY, "portion"), allowMissingColumns=True
    )
    return stored(
        apply_per_partition(
            combined,
            num_partitions,
            lambda rows: _build_partition_profiles(rows, rule),
            _OUTLINE_SCHEMA,
        ),
        "outlines",
    )


def _holders(sources: DataFrame, probes: DataFrame) -> DataFrame:
    """Materialize an inverted index with one row for each ``source`` and probe ``key`` that it contains.

    Each partition of sources looks up each of its distinct shingles only once, which avoids hot keys.
    """
    exchange = Exchange.sized_for(
        sources.agg(sum_or_zero("size")).first()[0] * _ENQUIRY.itemsize
    )
    num_partitions = exchange.portions

    def send_lookups(rows: pa.Table) -> pa.Table:
        keys = np.sort(deserialize_records(rows["keys"], _KEY))
        partition_id = rows["portion"][0].as_py()
        keys = keys[run_start_mask(keys)]
        lookups = np.empty(len(keys), _ENQUIRY)
        lookups["key"], lookups["portion"] = keys, partition_id
        return exchange.send(lookups, partition_id, "key")

    def resolve_lookups(rows: pa.Table) -> pa.Table:
        lookups = deserialize_records(rows["parcel"], _ENQUIRY)
        is_probe = pc.is_in(pa.array(lookups["key"]), rows["key"]).to_numpy(
            zero_copy_only=False
        )
        return exchange.send(
            lookups.compress(is_probe), rows["portion"][0].as_py(), "portion"
        )

    def build_postings(rows: pa.Table) -> pa.Table:
        probe_keys = pa.array(deserialize_records(rows["parcel"], _ENQUIRY)["key"])
        rows = rows.filter(rows["keys"].is_valid())
        probe_idx = (
            pc.index_in(deserialize_records(rows["keys"], _KEY), probe_keys)
            .fill_null(-1)
            .to_numpy()
        )
        packed_pairs = np.sort(
            (segment_ids(rows["size"].to_numpy()) * len(probe_keys) + probe_idx)[
                probe_idx >= 0
            ]
        )
        row_idx, probe_idx = np.divmod(
            packed_pairs[run_start_mask(packed_pairs)], len(probe_keys)
        )
        return (
            rows.select([*_EXCERPT, "size"])
            .take(row_idx)
            .append_column("key", probe_keys.take(probe_idx))
        )

    partitioned = sources.select(
        F.pmod(F.xxhash64(*_EXCERPT), F.lit(num_partitions)).alias("portion"),
        *_EXCERPT,
        "size",
        "keys"
    )
    requests = exchange.delivered(
        apply_per_partition(partitioned, num_partitions, send_lookups, PARCEL_SCHEMA),
        _ENQUIRY,
        "key",
    )
    requests = requests.unionByName(
        probes.withColumn("portion", F.pmod("key", F.lit(num_partitions))),
        allowMissingColumns=True,
    )
    responses = exchange.delivered(
        apply_per_partition(requests, num_partitions, resolve_lookups, PARCEL_SCHEMA),
        _ENQUIRY,
        "portion",
    )
    combined = partitioned.unionByName(responses, allowMissingColumns=True)
    postings = apply_per_partition(
        combined,
        num_partitions,
        build_postings,
        "doc_key binary, start int, size int, key long",
    )
    return stored(
        postings.select(F.struct(*_EXCERPT, "size").alias("source"), "key"), "holders"
    )


def _with_probe_shingles(excerpts: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    """Compute probe shingles where ``leads`` is null, and materialize the excerpts that have at least one."""

    def add_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield batch.filter(batch["leads"].is_valid())
            batch = batch.filter(batch["leads"].is_null())
            rows = zip(_iter_excerpts(batch, rule), batch["known"])
            probes = [
                _select_probe_shingles(
                    excerpt, np.frombuffer(known.as_py(), _KEY), rule
                )
                for excerpt, known in rows
            ]
            column_idx = batch.schema.get_field_index("leads")
            yield batch.set_column(
                column_idx,
                batch.field(column_idx),
                pa.array(probes, batch["leads"].type),
            )

    remaining = excerpts.filter(~F.col("is_gone") & (F.length("known") > 0))
    return stored(
        remaining.mapInArrow(add_probes, remaining.schema).filter(F.size("leads") > 0),
        "leads",
    )


def _search_sources(
    excerpts: DataFrame,
    postings: DataFrame,
    sources: DataFrame,
    shingles_per_block: int,
    rule: PassageDedupConfig,
) -> DataFrame:
    """Compare excerpts with the sources that contain their probes, in size-bounded blocks within each ``family``."""
    keyed = excerpts.withColumn("excerpt", F.struct(*_EXCERPT))
    max_shingles = (F.col("end") - F.col("start")) / 2
    salted = salt_by_key(keyed, ["family"], "excerpt", shingles_per_block, max_shingles)
    group = F.xxhash64("family", "part").alias("group")
    grouped = salted.select(group, *_EXCERPT, "text", "removed", "leads", "elsewhere")

    probes = grouped.select("group", "doc_key", F.explode("leads").alias("key"))
    latest = probes.groupBy("group", "key").agg(F.max("doc_key").alias("latest"))
    candidates = postings.join(latest, "key").filter(
        F.col("source.doc_key") < F.col("latest")
    )
    candidates = stored(candidates.select("group", "source").distinct(), "partners")
    candidates = salt_by_key(
        candidates, ["group"], "source", shingles_per_block, F.col("source.size")
    )

    block_keys = ["group", "part"]
    excerpt_rows = grouped.join(candidates.select(block_keys).distinct(), "group")
    source_rows = candidates.select(*block_keys, "source.doc_key", "source.start").join(
        sources, _EXCERPT
    )
    combined = excerpt_rows.unionByName(
        source_rows, allowMissingColumns=True
    ).repartition(get_shuffle_partitions(excerpt_rows.sparkSession), *block_keys)
    return stored(
        combined.groupBy(block_keys).applyInArrow(
            lambda rows: _search_block(rows, rule), PASSAGE_SCHEMA
        ),
        "variants",
    )


def _search_earliest_sources(
    excerpts: DataFrame,
    postings: DataFrame,
    sources: DataFrame,
    rule: PassageDedupConfig,
) -> DataFrame:
    """Compare excerpts with the earliest source containing each probe.

    Excerpts are grouped by their most common shingle so that they share sources.
    """
    earliest = postings.groupBy("key").agg(F.min("source").alias("source"))
    grouped = excerpts.withColumns(
        {"family": F.col("commonest"), "elsewhere": F.array().cast("array<long>")}
    )
    return _search_sources(grouped, earliest, sources, BLOCK_SHINGLES, rule)


def _assign_search_groups(excerpts: DataFrame, postings: DataFrame) -> DataFrame:
    """Materialize one row per excerpt and search group (``family``).

    ``leads`` holds the excerpt's probes in that group, and ``elsewhere`` those in lower-numbered groups. A probe's
    group is a hash of its earliest source, and probes with identical posting lists share one representative.
    """
    num_tasks = estimate_task_count(
        excerpts.sparkSession,
        excerpts.agg(sum_or_zero(F.col("end") - F.col("start"))).first()[0],
    )
    search_group = F.pmod(
        F.xxhash64("first"), F.lit(num_tasks * PORTIONS_PER_TASK)
    ).alias("family")
    signatures = postings.groupBy("key").agg(
        F.min("source").alias("first"), F.bit_xor(F.xxhash64("source")).alias("all")
    )
    representatives = signatures.select(
        "key",
        search_group,
        F.min("key").over(Window.partitionBy("first", "all")).alias("lead"),
    )
    preceding_groups = (
        Window.partitionBy(*_EXCERPT)
        .orderBy("family")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assignments = (
        excerpts.select(*_EXCERPT, F.explode("leads").alias("key"))
        .join(representatives, "key")
        .groupBy(*_EXCERPT, "family")
        .agg(F.collect_set("lead").alias("leads"))
        .withColumn(
            "elsewhere", F.flatten(F.collect_list("leads").over(preceding_groups))
        )
    )
    return stored(
        excerpts.select(*_EXCERPT, "end", "text", "removed").join(
            assignments, _EXCERPT
        ),
        "visits",
    )


def _search_all_sources(
    excerpts: DataFrame,
    postings: DataFrame,
    sources: DataFrame,
    rule: PassageDedupConfig,
) -> DataFrame:
    """Compare each excerpt once with every earlier source that contains one of its probes.

    The result is the same as checking all of those sources sequentially.
    """
    passages = _search_sources(
        _assign_search_groups(excerpts, postings),
        postings,
        sources,
        VENUE_SHINGLES,
        rule,
    )
    sorted_passages = F.sort_array(
        F.collect_set(F.struct("source_key", "start", "end"))
    ).alias("found")
    matches = excerpts.select(*_EXCERPT, "text", "removed").join(
        passages.groupBy("doc_key").agg(sorted_passages), "doc_key"
    )
    return stored(matches.mapInArrow(_keep_first_removals, PASSAGE_SCHEMA), "removals")


def with_variant_passages(
    passages: DataFrame, excerpts: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Extend ``passages`` with near-duplicates of earlier documents' text that remove more words from an excerpt.

    ``excerpts`` must have ``doc_key``, ``start``, ``end`` and binary ``text`` columns, and must not overlap.
    """
    annotated = stored(_with_removed_passages(excerpts, passages), "marked")
    profiles = _build_shingle_profiles(annotated, rule)
    earliest = profiles.groupBy("keys", "places", "repeats").agg(
        F.min(F.struct(*_EXCERPT)).alias("first")
    )
    size = (F.length("keys") / _KEY.itemsize).cast("int").alias("size")
    sources = stored(
        earliest.select("first.*", "keys", "places", size, "repeats"), "sources"
    )

    known = profiles.select(
        *_EXCERPT, "known", "commonest", F.lit(None).cast("array<long>").alias("leads")
    )
    unresolved = _with_probe_shingles(annotated.join(known, _EXCERPT), rule)
    if unresolved.isEmpty():
        return passages
    probes = unresolved.select(F.explode("leads").alias("key")).distinct()
    postings = _holders(sources, probes)
    passages = passages.union(
        _search_earliest_sources(unresolved, postings, sources, rule)
    )

    annotated = _with_removed_passages(
        unresolved.withColumnRenamed("removed", "earlier"), passages
    )
    unchanged_probes = F.when(
        F.col("removed").eqNullSafe(F.col("earlier")), F.col("leads")
    )
    unresolved = _with_probe_shingles(
        annotated.withColumn("leads", unchanged_probes).drop("earlier"), rule
    )
    return (
        passages
        if unresolved.isEmpty()
        else passages.union(_search_all_sources(unresolved, postings, sources, rule))
    )

"""Mix the sources of a corpus to target weights, in blocks of a fixed number of words.

Each source's documents are concatenated in id order and split into numbered blocks. A schedule assigns a block to
each slot of each output shard, and the two are joined on source and block number. This join key avoids skew even
if one source dominates. Planning uses only word counts; the texts are joined in on demand.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.columns import prevent_filter_pushdown
from clicktide.functions.times import period_index
from clicktide.llm.arrays import to_list_array, make_text_udf
from clicktide.llm.documents import doc_id, doc_key, stored, valid_utf8_text
from clicktide.llm.mix_schedule import SLOT_SCHEMA, MixSchedule, allocate_budget
from clicktide.llm.words import Words
from clicktide.operators.layout import with_row_index
from clicktide.operators.skew import balanced_slice_width, with_running_aggregate
from clicktide.runtime import create_small_dataframe, get_shuffle_partitions

BLOCK_WORDS = 2048
SHARD_BLOCKS = 4096
MAX_EPOCHS = 3


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(Words(texts).counts)


def _extract_word_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Extract the text of each word range. Ranges at a text's start or end keep its leading or trailing whitespace."""
    words = Words(texts)
    text_no = pc.list_parent_indices(ranges).to_numpy()
    first, end = (bound.to_numpy() for bound in ranges.flatten().flatten())
    starts = np.where(
        first == 0,
        words.text_starts[text_no],
        words.starts[words.bounds[text_no] + first],
    )
    is_last = end == words.counts[text_no]
    ends = np.where(
        is_last,
        words.text_starts[text_no + 1] - 1,
        words.ends[words.bounds[text_no] + end - 1],
    )
    segments = [
        words.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return to_list_array(
        pa.array(segments, pa.string()), ranges.value_lengths().to_numpy()
    )


def _cut(starts: Column, ends: Column) -> Column:
    ranges = F.arrays_zip(starts.alias("first"), ends.alias("end"))
    return make_text_udf(_extract_word_ranges, "array<string>")(
        valid_utf8_text("row.text"), ranges
    )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan that :func:`mix_sources` builds for ``docs``.

    ``sized`` has one row per input row, keyed by ``row_no``. ``spans`` has one row per document segment in a slot,
    with columns ``shard``, ``slot``, ``source``, ``epoch``, ``row_no``, ``doc_id``, ``first_word`` and ``end_word``.
    """

    docs: DataFrame
    sized: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size`` and words ``taken``, with its ``source_size`` and ``target``."""
        sampled = self.spans.groupBy("row_no").agg(
            F.sum(F.col("end_word") - F.col("first_word")).alias("taken")
        )
        doc_usage = self.sized.join(sampled, "row_no", "left").fillna({"taken": 0})
        return doc_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def _with_rows(self, doc_spans: DataFrame) -> DataFrame:
        rows = self.docs.select(
            doc_key("source"), F.struct("*").alias("row")
        ).dropDuplicates(["doc_key"])
        return rows.join(doc_spans, "doc_key")

    def blocks(self) -> DataFrame:
        """Return one row per block, with ``shard``, ``slot``, ``source``, ``n_words``, ``doc_ids`` and ``text``.

        A line feed separates the documents in a block.
        """
        spans = F.collect_list(
            F.struct("shard", "slot", "first_word", "end_word")
        ).alias("spans")
        doc_spans = self.spans.groupBy(
            "doc_key", "row_no", "doc_id", "source", "epoch"
        ).agg(spans)
        texts = prevent_filter_pushdown(
            _cut(F.col("spans.first_word"), F.col("spans.end_word"))
        ).alias("text")
        segments = (
            self._with_rows(doc_spans)
            .select("row_no", "doc_id", "source", "spans", texts)
            .select(
                "row_no", "doc_id", "source", F.inline(F.arrays_zip("spans", "text"))
            )
        )
        packed = segments.groupBy("spans.shard", "spans.slot", "source").agg(
            F.sum(F.col("spans.end_word") - F.col("spans.first_word")).alias("n_words"),
            F.sort_array(F.collect_list(F.struct("row_no", "doc_id", "text"))).alias(
                "pieces"
            ),
        )
        contents = {
            "doc_ids": F.col("pieces.doc_id"),
            "text": F.array_join("pieces.text", "\n"),
        }
        return packed.withColumns(contents).drop("pieces")

    def documents(self) -> DataFrame:
        """Return the sampled rows of ``docs`` with all their columns, repeated once for each time they are sampled.

        If an epoch samples only segments of a document, each segment becomes a row with that segment as its ``text``.
        """
        bounds = [
            F.sort_array(F.collect_list(name)).alias(name)
            for name in ("first_word", "end_word")
        ]
        doc_spans = self.spans.groupBy("doc_key", "row_no", "epoch").agg(*bounds)
        # Merge adjacent spans by dropping their shared boundaries.
        segments = _cut(
            F.array_except("first_word", "end_word"),
            F.array_except("end_word", "first_word"),
        )
        sampled = self._with_rows(doc_spans).select(
            "row", F.explode_outer(segments).alias("part")
        )
        return sampled.select(
            F.col("row").withField("text", F.col("part")).alias("row")
        ).select("row.*")


def _build_slots(spark: SparkSession, schedule: MixSchedule) -> DataFrame:
    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch.to_pylist():
                yield from schedule.slots(**group)

    groups = list(schedule.groups())
    groups_df = create_small_dataframe(
        spark, groups, "first_shard long, drawn array<long>, quotas array<long>"
    )
    num_partitions = max(1, min(len(groups), get_shuffle_partitions(spark)))
    # Force a sort-merge join: slots compress so well that Spark would otherwise broadcast many millions of rows.
    return stored(
        groups_df.repartition(num_partitions).mapInArrow(generate_slots, SLOT_SCHEMA),
        "slots",
    ).hint("merge")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    share: float = 1,
    max_epochs: float = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the word count of ``docs``, allocated across ``source`` values by ``weights``.

    Each source is capped at ``max_epochs`` epochs; any shortfall is redistributed to the others by weight. Each
    source meets its target to the nearest word. Words are delimited by ASCII whitespace. The mix depends only on the
    rows and the arguments, not on the input's storage layout or the cluster.

    Null is a valid source. Sources missing from ``weights`` are not sampled and have a null ``source_size``.
    Null and empty texts have size 0 and are never sampled. Null ids sort last, a hash of the text breaks ties,
    and duplicate rows count as separate documents. Other columns do not affect the plan, whatever their names.
    Empty input produces an empty mix.
    """
    if (
        min(block_words, shard_blocks) < 1
        or min(share, max_epochs, *weights.values()) < 0
    ):
        raise ValueError(
            "blocks and shards cannot be empty, nor weights, the share or the epochs negative"
        )
    spark = docs.sparkSession
    size = make_text_udf(_count_words, "long")(valid_utf8_text()).alias("size")
    word_counts = docs.select(
        doc_key("source"), doc_id(), F.col("source").cast("string"), size
    )
    # Both broadcast tables are small: one row per entry in weights.
    source_names = F.broadcast(
        create_small_dataframe(
            spark, list(enumerate(weights)), "source_no long, name string"
        )
    )
    with_source_no = word_counts.join(
        source_names, F.col("source").eqNullSafe(F.col("name")), "left"
    ).drop("name")
    word_counts = stored(
        with_source_no.withColumn("copy", F.monotonically_increasing_id()),
        "word-counts",
    )

    totals = dict(word_counts.groupBy("source_no").agg(F.sum("size")).collect())
    sizes = [totals.get(source_no, 0) for source_no in range(len(weights))]
    limits = [Fraction(max_epochs) * size for size in sizes]
    targets = allocate_budget(
        Fraction(share) * sum(totals.values()), list(weights.values()), limits
    )
    word_quotas = [
        min(round(target), int(limit)) for target, limit in zip(targets, limits)
    ]
    schedule = MixSchedule(
        np.array(sizes, np.int64),
        np.array(word_quotas, np.int64),
        block_words,
        shard_blocks,
        seed,
    )
    sources = [
        (source_no, size, float(target))
        for source_no, (size, target) in enumerate(zip(sizes, targets))
    ]
    sources = F.broadcast(
        create_small_dataframe(
            spark, sources, "source_no long, source_size long, target double"
        )
    )

    indexed = with_row_index(
        word_counts.orderBy("source_no", "doc_key", "copy"), "row_no"
    ).drop("copy")
    width = balanced_slice_width(word_counts.count())
    doc_offsets = with_running_aggregate(
        indexed,
        "end",
        F.sum,
        "size",
        position="row_no",
        slice_width=width,
        by=["source_no"],
    )
    sized = stored(
        doc_offsets.join(sources, "source_no", "left").fillna({"target": 0.0}),
        "laid-out",
    )

    doc_start = F.col("end") - F.col("size")
    block_start = F.col("block") * block_words
    blocks = F.sequence(
        period_index(doc_start, block_words),
        period_index(F.col("end") - 1, block_words),
    )
    bounds = {
        "first_word": F.greatest(block_start - doc_start, F.lit(0)),
        "end_word": F.least(block_start + F.col("length") - doc_start, F.col("size")),
    }
    spans = (
        sized.filter(F.col("size") > 0)
        .withColumn("block", F.explode(blocks))
        .join(_build_slots(spark, schedule), ["source_no", "block"])
        .withColumns(bounds)
        .filter(F.col("end_word") > F.col("first_word"))
        .select(
            "shard", "slot", "source", "epoch", "row_no", "doc_key", "doc_id", *bounds
        )
    )
    return MixPlan(docs, sized, spans)

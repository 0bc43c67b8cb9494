"""Document quality filtering with two heuristic rules and a classifier trained on labelled documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.llm.arrays import expand_ranges, numbered, segment_ids, make_text_udf
from clicktide.llm.documents import (
    doc_id,
    doc_key,
    stored,
    valid_utf8_text,
    with_struct_fields,
)
from clicktide.llm.quality_model import QualityModel, fit_calibrated
from clicktide.llm.words import Words

MAX_TRAINING_ROWS = 4_000
MAX_TRAINING_BYTES = 24 << 20
# Texts larger than this fraction of the sample's byte budget are added last, if they still fit.
OVERSIZED_FRACTION = 0.05
NUM_FOLDS = 3
SYMBOLS = b"#*$%&|<>"

_VERDICT_TYPE = (
    "struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,"
    "base_failed:boolean,kept:boolean,quality_probability:double,grade:string>"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for filtering and grading documents.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    of them are in repeated phrases. Its grade is ``low`` for a probability below ``keep``, ``high`` at or above
    ``high``, and ``medium`` in between.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    keep: float = 0.5
    high: float = 0.9


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> QualityModel:
    """Fit the classifier on the documents whose ``doc_id`` has a ``quality`` of 1 (good) or 0 in ``labels``.

    Training uses a sample of at most ``max_rows`` whole texts and ``max_bytes``, selected by a hash of the id, so it
    does not depend on the tables' physical layout. Null labels and ids are ignored, an id with conflicting labels is
    treated as low quality, and texts are deduplicated by id.
    """
    sample_hash = F.xxhash64("doc_id")
    is_good = F.col("quality").cast("int") > 0
    doc_labels = (
        labels.filter(is_good.isNotNull())
        .groupBy(doc_id())
        .agg(F.every(is_good).alias("good"))
    )
    sampled_labels = (
        doc_labels.join(docs.select(doc_id()).distinct(), "doc_id", "left_semi")
        .orderBy(sample_hash)
        .limit(max_rows)
    )
    texts = docs.select(doc_id(), "text").join(
        F.broadcast(stored(sampled_labels, "chosen-labels")), "doc_id"
    )
    texts = texts.groupBy("doc_id", "good").agg(
        F.min_by(valid_utf8_text(), doc_key()).alias("text")
    )
    sized_texts = texts.withColumn(
        "bytes", F.coalesce(F.octet_length("text"), F.lit(0))
    )
    sized_texts = stored(sized_texts.filter(F.col("bytes") <= max_bytes), "labelled")
    # This unpartitioned window processes at most ``max_rows`` sizes and none of the texts.
    cumulative_bytes = F.sum("bytes").over(
        Window.orderBy(F.col("bytes") > OVERSIZED_FRACTION * max_bytes, sample_hash)
    )
    within_budget = sized_texts.select(
        "doc_id", cumulative_bytes.alias("filled")
    ).filter(F.col("filled") <= max_bytes)
    sample = (
        sized_texts.join(F.broadcast(within_budget), "doc_id", "left_semi")
        # Assign duplicate texts to the same fold so that training data does not leak into calibration.
        .select(
            "doc_id",
            "text",
            "good",
            F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS)).alias("fold"),
        )
        .toArrow()
        .sort_by("doc_id")
    )
    return fit_calibrated(
        sample["text"].combine_chunks(),
        sample["good"].to_numpy(),
        sample["fold"].to_numpy(),
    )


def _in_repeated_phrase(words: Words, word_ids: np.ndarray) -> np.ndarray:
    """Mark the words that belong to a word trigram occurring more than once in the same text."""
    trigram_counts = np.maximum(words.counts - 2, 0)
    starts = expand_ranges(words.bounds[:-1], trigram_counts)
    radix = len(word_ids)
    bigram_ids = numbered(
        (segment_ids(trigram_counts) * radix + word_ids[starts]) * radix
        + word_ids[starts + 1]
    )
    trigram_ids = numbered(bigram_ids * radix + word_ids[starts + 2])
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return is_repeated


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts)
    word_ids, vocabulary = words.numbered()
    text_idx = segment_ids(words.counts)
    encoded = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    metrics = {
        "n_words": words.counts,
        "word_chars": np.bincount(
            text_idx,
            pc.utf8_length(vocabulary.cast(pa.string())).to_numpy()[word_ids],
            len(texts),
        ),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in encoded
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in encoded],
        "n_repeat_words": np.bincount(
            text_idx, _in_repeated_phrase(words, word_ids), len(texts)
        ),
    }
    return {
        name: np.asarray(values).astype(np.int64) for name, values in metrics.items()
    }


def _evaluate_quality(
    docs: DataFrame, model: QualityModel, thresholds: QualityThresholds
) -> Column:
    # The model has one weight per hash bucket, so the broadcast size is independent of the corpus.
    weights_bc = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_texts(texts: pa.Array) -> pa.Array:
        metrics = _compute_metrics(texts)
        probability = QualityModel(weights_bc.value).probabilities(texts)
        n_words = metrics["n_words"]
        failed = (n_words < thresholds.min_words) | (
            100 * metrics["n_repeat_words"] > thresholds.max_repeat_percent * n_words
        )
        results = {
            "base_failed": failed,
            "kept": ~failed & (probability >= thresholds.keep),
            "quality_probability": probability,
            "grade": np.select(
                [probability < thresholds.keep, probability < thresholds.high],
                ["low", "medium"],
                "high",
            ),
        }
        return pa.record_batch(metrics | results).to_struct_array()

    return make_text_udf(score_texts, _VERDICT_TYPE)(valid_utf8_text())


def with_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and filter results for each whole ``text``, without a shuffle.

    - ``n_words`` (split on ASCII whitespace), ``word_chars`` (characters in those words) and ``n_symbols``
      (occurrences of ``SYMBOLS``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in a trigram that occurs more than once in the text;
    - ``base_failed``, the model's ``quality_probability`` and its ``grade``, as defined by ``thresholds``;
    - ``kept``: passes the base rules and is not graded low. A probability equal to the threshold passes.

    A null text is treated as empty and therefore fails. Rows are scored independently, so duplicates get the same
    result, and empty input gives empty output. Existing columns with these names are overwritten; all others pass
    through unchanged, including nulls.
    """
    return with_struct_fields(docs, _evaluate_quality(docs, model, thresholds))


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that :func:`with_quality` marks as ``kept``, without adding or overwriting any columns."""
    return docs.filter(_evaluate_quality(docs, model, thresholds)["kept"])

"""Predefined queries that apply the corpus operators to whole tables. Each takes ``(spark, data_dir)``.

``data_dir`` holds ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels`` (``doc_id``,
``quality``), ``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``).
"""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.decontamination import compute_benchmark_overlap
from clicktide.llm.html_extraction import with_main_text
from clicktide.llm.line_dedup import drop_duplicate_lines
from clicktide.llm.mixing import mix_sources
from clicktide.llm.quality import train_quality_model, with_quality
from clicktide.llm.secret_scan import BASE_DETECTORS, DETECTORS, scan_secrets
from clicktide.llm.sharding import write_shards
from clicktide.llm.simhash import find_near_duplicate_groups
from clicktide.llm.substring_dedup import drop_duplicate_passages
from clicktide.llm.token_output import read_tokens, write_tokens
from clicktide.sources.tables import read_table
from clicktide.storage import create_work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SHARDS = 24
SOURCE_WEIGHTS = (1, 2, 3)
MAX_SOURCES = 100_000


def round_robin_weights(docs: DataFrame) -> dict[str | None, int]:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by name with nulls last."""
    sources = (
        docs.select(F.col("source").cast("string"))
        .distinct()
        .orderBy(F.asc_nulls_last("source"))
    )
    names = [name for (name,) in sources.take(MAX_SOURCES + 1)]
    if len(names) > MAX_SOURCES:
        raise ValueError(
            f"there are over {MAX_SOURCES} sources; group them before giving each a weight"
        )
    return dict(zip(names, cycle(SOURCE_WEIGHTS)))


def write_and_summarize_tokens(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as token files in a work directory, then read them back and summarize each document."""
    spark = docs.sparkSession
    output_dir = f"{create_work_dir(spark, 'tokens')}/files"
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_tokens(docs, output_dir, tokenizer_file, END_ID, by_word=True)
    return read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token files and return each document's offset, token count and checksum."""
    return write_and_summarize_tokens(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap and matched items, and flag contaminated documents."""
    overlap = compute_benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, calibrated probability of being good, and keep/drop decision."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_quality(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels"))
    ).drop("text")


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are exact or near duplicates of text in an earlier document."""
    return drop_duplicate_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return drop_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return with_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def secret_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document and how many appear to be live.

    Each document is treated as a repository owned by its source. Base detector spans start where the full match
    does, so an assignment's span includes the variable name.
    """

    def filter_secrets(field: str, value: str | bool) -> Column:
        return F.filter("secrets", lambda secret: secret[field] == value)

    def count_secrets(field: str, value: str) -> Column:
        return F.size(filter_secrets(field, value)).cast("long").alias(f"n_{value}")

    def to_span(secret: Column) -> Column:
        start = F.when(secret["is_base"], secret["match_start"]).otherwise(
            secret["start"]
        )
        rank = F.array_position(
            F.lit([detector.kind for detector in DETECTORS]), secret["kind"]
        )
        return F.struct(
            start.alias("start"),
            rank.alias("rank"),
            *(secret[key].alias(key) for key in ("end", "kind")),
        )

    def format_spans(secrets: Column) -> Column:
        spans = F.sort_array(F.transform(secrets, to_span))
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(
        read_table(spark, data_dir, "documents"), repository="doc_id", owner="source"
    ).select(
        "doc_id",
        *(count_secrets("kind", detector.kind) for detector in BASE_DETECTORS),
        F.sha2(format_spans(filter_secrets("is_base", True)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets("verdict", "live"),
        count_secrets("verdict", "example"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus in random order as 24 shards of equal row count and return each document's shard and slot."""
    output_dir = f"{create_work_dir(spark, 'shards')}/rows"
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return write_shards(
        read_table(spark, data_dir, "documents"), output_dir, SHARDS
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word usage for a weighted source mix of the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, round_robin_weights(docs)).usage()


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))

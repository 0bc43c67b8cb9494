"""Pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the tables described in ``clicktide.llm.queries``.
Every stage except the last preserves the columns of ``docs``, including extra columns with any name. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.decontamination import decontaminate
from clicktide.llm.documents import stored
from clicktide.llm.mixing import mix_sources
from clicktide.llm.quality import filter_by_quality, train_quality_model
from clicktide.llm.queries import round_robin_weights, write_and_summarize_tokens
from clicktide.llm.simhash import drop_near_duplicates
from clicktide.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the base rules or the classifier, including null and empty texts.

    Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with at least 5% benchmark overlap. All other rows, including null texts, are unchanged."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate and drop rows to give each source its target share of words. Rows without words are dropped.

    Repeated and truncated rows keep their ``doc_id``, and a null source is treated like any other source.
    """
    mixed = mix_sources(docs, round_robin_weights(docs)).documents()
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row to token files and return its location, length and checksum. Null texts are encoded as empty."""
    return write_and_summarize_tokens(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

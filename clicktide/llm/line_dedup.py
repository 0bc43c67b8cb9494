"""Remove exact and near-duplicate lines across a corpus, such as notices, menus and templated sentences.

Lines are compared as sets of character shingles. MinHash LSH assigns similar lines to shared *buckets*, exact
Jaccard similarity determines the edges within each bucket, and union-find merges them into connected components.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.columns import prevent_filter_pushdown, sum_or_zero
from clicktide.llm.components import with_component_root
from clicktide.llm.documents import (
    doc_key,
    doc_id_from_key,
    pack_non_text_columns,
    stored,
    unpack_row,
)
from clicktide.llm.grouping import find_shared_key_records
from clicktide.llm.line_buckets import PART_LINES, find_bucket_components
from clicktide.llm.line_similarity import (
    BAND_DTYPE,
    BAND_SCHEMA,
    LineDedupConfig,
    band_records,
)
from clicktide.llm.words import WHITESPACE
from clicktide.operators.skew import join_salted


def _split_lines() -> Column:
    """Split ``text`` into lines. This also converts invalid UTF-8 bytes to replacement characters."""
    return F.split(F.col("text").cast("string"), "\n")


def find_duplicate_lines(
    docs: DataFrame,
    rule: LineDedupConfig = LineDedupConfig(),
    part_lines: int = PART_LINES,
) -> DataFrame:
    """Return each duplicate line's ``doc_key`` and ``line_no``, with the position of the line ``kept`` instead.

    Exact duplicates are identified by a 64-bit hash. Buckets are verified in parts of about ``part_lines`` lines, or
    fewer for long lines. Part size does not affect the result.
    """
    lines = (
        docs.select(doc_key(), _split_lines().alias("lines"))
        .select("doc_key", F.posexplode_outer("lines").alias("line_no", "line"))
        .filter(F.octet_length(F.ltrim("line", F.lit(WHITESPACE.decode()))) > 0)
        .withColumn("line_id", F.xxhash64("line"))
    )
    contents = lines.select("line_id", "line")
    line_count = docs.agg(sum_or_zero(F.array_size(_split_lines()))).first()[0]
    collisions = find_shared_key_records(
        contents,
        partial(band_records, rule=rule),
        BAND_DTYPE,
        BAND_SCHEMA,
        line_count * rule.bands,
    )
    buckets = stored(collisions.distinct(), "buckets")
    candidates = stored(
        buckets.select("line_id", F.lit(True).alias("is_candidate")).distinct(),
        "candidates",
    )
    # One more pass records all line positions and the candidates' texts. Spark handles join skew from frequent lines.
    flagged = lines.join(candidates.hint("shuffle_hash"), "line_id", "left")
    occurrences = stored(
        flagged.withColumn("line", F.when(F.col("is_candidate"), F.col("line"))),
        "lines",
    )
    texts = stored(
        occurrences.filter("is_candidate").select("line_id", "line").distinct(),
        "candidate-lines",
    )
    components = find_bucket_components(buckets, texts, rule, part_lines)

    positions = stored(
        with_component_root(
            occurrences.drop("line", "is_candidate"), "line_id", components
        ).drop("line_id"),
        "places",
    )
    position = F.struct("doc_key", "line_no")
    first_positions = positions.groupBy("root").agg(
        F.min(position).alias("kept"), F.count("*").alias("rows")
    )
    duplicates = join_salted(
        positions, first_positions.filter(F.col("rows") > 1), "root", "rows"
    )
    return duplicates.filter(position != F.col("kept")).drop("root").distinct()


def drop_duplicate_lines(
    docs: DataFrame,
    rule: LineDedupConfig = LineDedupConfig(),
    part_lines: int = PART_LINES,
) -> DataFrame:
    """Remove duplicate lines from each row's ``text``, keeping the first line of each connected component.

    Lines are split on line feeds and ordered by ``doc_id`` and position, so duplicates within a document are also
    removed. Blank lines are always kept, and lines shorter than a shingle only match exactly. ``n_removed_lines``
    counts the removed lines, and ``removed`` lists each one's zero-based ``line_no`` with the ``kept_doc_id`` and
    ``kept_line_no`` of the line kept instead.

    Null and empty texts are unchanged, and long lines are never truncated. Null ids sort last, and a hash of the
    text breaks ties. Rows with the same id and text count as one document and get the same result. Other columns
    are passed through unless their names collide with a new column. Empty input produces empty output.
    """
    kept_position = doc_id_from_key("kept.doc_key").alias("kept_doc_id"), F.col(
        "kept.line_no"
    ).alias("kept_line_no")
    removal = F.struct("line_no", *kept_position)
    duplicates_by_doc = find_duplicate_lines(docs, rule, part_lines).groupBy("doc_key")
    removals = stored(
        duplicates_by_doc.agg(F.sort_array(F.collect_list(removal)).alias("removed")),
        "removals",
    )
    lines = prevent_filter_pushdown(
        F.when(F.col("removed").isNotNull(), _split_lines())
    ).alias("lines")
    docs_with_removals = (
        docs.select(
            pack_non_text_columns(docs), doc_key(), F.col("text").cast("string")
        )
        .join(removals.hint("shuffle_hash"), "doc_key", "left")
        .select("row", "text", "removed", lines)
        .withColumn("removed", F.coalesce("removed", F.array()))
    )
    kept_line_nos = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), F.col("removed.line_no")
    )
    kept_lines = F.transform(kept_line_nos, lambda line_no: F.col("lines")[line_no])
    return unpack_row(
        docs_with_removals,
        F.size("removed").cast("long").alias("n_removed_lines"),
        "removed",
        F.coalesce(F.array_join(kept_lines, "\n"), "text").alias("text"),
    )

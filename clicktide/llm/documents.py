"""Helpers for the document columns that operators read and the intermediate tables they write."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.columns import ColumnOrName, prevent_filter_pushdown
from clicktide.runtime import session_settings
from clicktide.storage import materialize

_SIGN_BIT = -(2**63)
_NO_ID = 2**63 - 1

# Clean up shuffle files once a step is materialized; they are no longer needed and would accumulate across steps.
WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` to a table in shared storage, which survives executor loss, and read it back."""
    with session_settings(rows.sparkSession, WRITE_SETTINGS):
        return materialize(rows, label)


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def valid_utf8_text(name: str = "text") -> Column:
    """Return a text column with invalid UTF-8 sequences converted to the Unicode replacement character."""
    return F.make_valid_utf8(F.col(name).cast("string")).alias(name)


def doc_key(*extra_columns: ColumnOrName) -> Column:
    """Build ``doc_key``, a 12-byte document identifier that sorts by ``doc_id`` with nulls last.

    The key is the ID followed by a hash of the text and any ``extra_columns``. Rows with a duplicate or null ID
    therefore count as distinct documents unless those columns also match.
    """
    unsigned_id = F.coalesce(doc_id(), F.lit(_NO_ID)).bitwiseXOR(_SIGN_BIT)
    return F.unhex(
        F.format_string("%016x%08x", unsigned_id, F.hash("text", *extra_columns))
    ).alias("doc_key")


def doc_id_from_key(key: ColumnOrName) -> Column:
    """Extract the original ``doc_id`` from a :func:`doc_key`."""
    signed_id = (
        F.conv(F.hex(F.substring(key, 1, 8)), 16, -10)
        .cast("long")
        .bitwiseXOR(_SIGN_BIT)
    )
    return F.nullif(signed_id, F.lit(_NO_ID))


def pack_non_text_columns(docs: DataFrame) -> Column:
    """Pack all columns except ``text`` into a ``row`` struct to avoid name collisions with an operator's columns."""
    return F.struct(
        *(f"`{name.replace('`', '``')}`" for name in docs.drop("text").columns)
    ).alias("row")


def unpack_row(rows: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Expand the ``row`` struct into columns and append ``extra_columns``, which replace fields of the same name."""
    projected_df = rows.select("row", *extra_columns)
    replaced_names = {name.lower() for name in projected_df.columns[1:]}
    field_names = (
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in replaced_names
    )
    return projected_df.select(
        *(F.col("row")[name].alias(name) for name in field_names),
        *projected_df.columns[1:],
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any of the same name. The struct is evaluated only once."""
    return unpack_row(
        rows.select(
            F.struct("*").alias("row"), prevent_filter_pushdown(struct).alias("added")
        ),
        "added.*",
    )

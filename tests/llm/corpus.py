"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.runtime import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "Kept",
    "n_words",
    "contaminated",
    "component_id",
    "fingerprint",
    "row",
    "record",
    "doc_key",
    "key",
    "root",
    "count",
    "size",
    "target",
    "taken",
    "spans",
    "start",
    "end",
    "line",
    "lines",
    "bucket",
    "step",
    "part",
    "earlier",
    "hex",
    "owner",
    "good",
    "_key",
    "odd.name",
)


def random_words(count: int, seed: object) -> list[str]:
    """Generate random words from a vocabulary large enough that different seeds share no phrase."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def random_text(count: int, seed: object) -> str:
    """Join the output of :func:`random_words` with spaces."""
    return " ".join(random_words(count, seed))


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def make_docs(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        (doc_id, text, None, (*source, "web")[0], text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return create_small_dataframe(spark, records, DOCUMENT_SCHEMA).coalesce(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return rows.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_rows(long_doc_words: int = 200_000) -> list[tuple]:
    """Return rows that cover edge cases.

    Includes nulls in every column, blank and very long texts, unusual characters, extreme and duplicate IDs, and
    duplicate rows.
    """
    return [
        (9001, None, "web"),
        (9002, "", None),
        (9003, " \t\r\n\v\f\n", "web"),
        (9004, "One", ""),
        (
            9005,
            "ÉCOLE École \U0001f600 a b ́x \x00 <|endoftext|> İ ΣΟΦΟΣ \x1f\x85 it's 12",
            None,
        ),
        (9006, random_text(long_doc_words, "long"), "books"),
        (None, random_text(60, "no id"), "web"),
        (None, None, None),
        (9007, random_text(60, "repeated row"), "web"),
        (9007, random_text(60, "repeated row"), "web"),
        (9007, random_text(60, "same id"), "web"),
        (-(2**63), random_text(60, "least id"), "web"),
        (2**63 - 2, random_text(60, "large id"), "web"),
    ]


def id_sort_key(doc_id: int | None) -> tuple:
    """Return a sort key that orders IDs with nulls last."""
    return doc_id is None, doc_id or 0


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Return the path to a public tokenizer vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def collect_dicts(rows: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return rows.toArrow().to_pylist()

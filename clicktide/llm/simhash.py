"""Near-duplicate detection with SimHash: similar texts get fingerprints with a small Hamming distance."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clicktide.llm.arrays import expand_ranges, segment_ids, make_text_udf
from clicktide.llm.bk_trees import find_near_duplicate_edges
from clicktide.llm.components import connected_components, with_component_root
from clicktide.llm.documents import doc_id, doc_key, stored, valid_utf8_text
from clicktide.llm.words import Words
from clicktide.operators.skew import join_salted

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts, fold_case=True)
    normalized_text, offsets = words.spaced()
    lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    first_word_indices = expand_ranges(words.bounds[:-1], shingle_counts)
    starts = offsets[first_word_indices]
    ends = offsets[first_word_indices + np.repeat(lengths, shingle_counts)] - 1
    shingles = map(
        normalized_text.__getitem__, map(slice, memoryview(starts), memoryview(ends))
    )
    return (
        np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)),
            "<u8",
            len(first_word_indices),
        ),
        shingle_counts,
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, shingle_counts = _shingle_hashes(texts, shingle_words)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bin_offsets = segment_ids(shingle_counts) * 256
    # Count set bits with a histogram for each of the eight byte positions to avoid unpacking every hash.
    bit_counts = [
        np.bincount(
            bin_offsets + byte_values, minlength=len(shingle_counts) * 256
        ).reshape(-1, 256)
        @ byte_to_bits
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority_bits, axis=1).view("<i8").ravel())


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of ``text``.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates. A shingle is
    ``shingle_words`` consecutive whitespace-delimited words, ASCII-lowercased and joined by single spaces. A shorter
    text forms a single shingle. Text that is null or has no words gets fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def _assign_root_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ID, key and fingerprint, along with the ``root`` fingerprint of its group.

    Fingerprints are deduplicated first, so each is searched only once.
    """
    fingerprinted_docs = docs.select(
        doc_id(),
        doc_key(),
        fingerprint(valid_utf8_text(), shingle_words).alias("fingerprint"),
    )
    fingerprints = stored(fingerprinted_docs, "prints")
    fingerprint_counts = stored(
        fingerprints.groupBy("fingerprint").count(), "distinct-prints"
    )
    components = connected_components(
        find_near_duplicate_edges(fingerprint_counts, max_distance)
    )
    return join_salted(
        fingerprints,
        with_component_root(fingerprint_counts, "fingerprint", components),
        "fingerprint",
        "count",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum ID in its group.

    Two documents share an edge if their fingerprints differ in at most ``max_distance`` bits, and each connected
    component is a group. Null and empty texts have fingerprint 0 and are grouped like any other. Every input row
    produces an output row, including duplicates; ``component_id`` is null only if all IDs in the group are null.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    docs_with_root = stored(
        _assign_root_fingerprints(docs, shingle_words, max_distance), "groups"
    )
    group_stats = docs_with_root.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("rows")
    )
    return join_salted(docs_with_root, group_stats, "root", "rows").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, preserving all columns regardless of name.

    The row with the minimum ID is kept. Null IDs sort last, and ties are broken by a hash of the text.
    """
    canonical_keys = (
        _assign_root_fingerprints(docs, shingle_words, max_distance)
        .groupBy("root")
        .agg(F.min("doc_key").alias("doc_key"))
    )
    keyed_docs = docs.select(doc_key(), F.struct("*").alias("row")).dropDuplicates(
        ["doc_key"]
    )
    return keyed_docs.join(
        stored(canonical_keys.select("doc_key"), "survivors"), "doc_key", "left_semi"
    ).select("row.*")

"""NumPy and Arrow steps that the operators share inside their tasks.

Many short sequences, such as the words of many texts, are held as one flat array and their ``counts``.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Text is worked on in slices that keep the temporary arrays small. Each row counts for some bytes of its own.
SLICE_BYTES = 1 << 20
ROW_BYTES = 256

# The odd multipliers of the SplitMix64 generator's output function.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each sequence begins in the flat array, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """For each element of the flat array, the number of its sequence."""
    return np.repeat(np.arange(len(counts)), counts)


def expand_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive integers from each ``starts[i]``, one range after the other."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True for the first value and for each that differs from the one before it."""
    opens = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=opens[1:])
    return opens


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """The stable order of signed 64-bit hashes. Sorting them with their places in the low bits beats ``argsort``."""
    low_bits = (1 << len(hashes).bit_length()) - 1
    order = np.sort(hashes & ~low_bits | np.arange(len(hashes))) & low_bits
    ordered = hashes[order]
    return (
        order[ordered.argsort(kind="stable")]
        if (ordered[1:] < ordered[:-1]).any()
        else order
    )


def rank_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each hash's rank among the distinct ones, their :func:`hash_order`, and which in that order open a run."""
    order = argsort_hashes(hashes)
    ranks = np.empty(len(hashes), np.int64)
    opens = run_start_mask(hashes[order])
    ranks[order] = opens.astype(np.int64).cumsum() - 1
    return ranks, order, opens


def numbered(values: np.ndarray | pa.Array) -> np.ndarray:
    """Number the distinct values from 0, in the order of their first occurrence."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """The sequences as an Arrow column of lists."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The flat array and the counts of an Arrow column of lists of numbers."""
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


def mix_bits(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 32-bit or 64-bit integers."""
    half = values.itemsize * 4
    for mixer in np.array(_HASH_MULTIPLIERS, np.uint64).astype(values.dtype):
        values = values ^ (values >> half)
        values *= mixer
    return values ^ (values >> half)


def odd_multipliers(count: int, seed: int, dtype: type) -> np.ndarray:
    """Fixed pseudorandom odd numbers. Multiplying scrambled values by each puts them in another random order."""
    return (
        mix_bits(
            mix_bits(np.full(count, seed + 1, np.uint64))
            + np.arange(count, dtype=np.uint64)
        ).astype(dtype)
        | 1
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into runs whose ``sizes`` add up to ``limit`` at most. A larger row makes a run of its own."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut ``texts`` into runs of at most ``max_bytes``. A longer text makes a run of its own, whole."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, max_bytes
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], text: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose column ``text`` is cut as by :func:`text_slices`."""
    return (
        batch[rows] for batch in batches for rows in slice_texts(batch[text], max_bytes)
    )


def make_text_udf(
    compute: Callable[..., pa.Array], returns: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """A column function that applies ``compute`` to slices of texts and of any further columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        slices = slice_texts(columns[0], max_bytes)
        return pa.concat_arrays(
            [compute(*(column[rows] for column in columns)) for rows in slices]
        )

    return F.arrow_udf(apply, returns)

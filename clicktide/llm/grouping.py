"""Find and group rows that share a key in skewed data, where nearly all keys are unique and a few are hot."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.arrays import argsort_hashes, counts_to_offsets, run_start_mask
from clicktide.llm.documents import stored
from clicktide.runtime import get_shuffle_partitions

# A task's shuffle input is split into this many logical partitions (the ``portion`` column) of up to about this
# size, which are passed to Python one at a time.
PORTIONS_PER_TASK = 8
PORTION_BYTES = 16 << 20
# Partitions sized from an upper bound are usually less than half full, so each task can take more of them.
PORTIONS_PER_FULL_TASK = 16
# Buffered records are serialized once they reach this many bytes.
PACKING_BYTES = 16 << 20

PARCEL_SCHEMA = "portion long, parcel binary"

RecordFactory = Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]]


def estimate_task_count(spark: SparkSession, shuffle_bytes: float) -> int:
    """Return the session's shuffle task count, raised if needed to keep logical partitions small (they can't spill)."""
    return max(
        get_shuffle_partitions(spark),
        math.ceil(shuffle_bytes / (PORTIONS_PER_TASK * PORTION_BYTES)),
    )


def estimate_partition_count(shuffle_bytes: float) -> int:
    """Return the number of logical partitions needed to keep each small, regardless of the session's task count."""
    return max(1, math.ceil(shuffle_bytes / PORTION_BYTES))


def apply_per_partition(
    rows: DataFrame,
    num_partitions: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each logical partition (``portion``). ``num_partitions`` is their approximate count.

    Starting a Python worker costs as much as processing a small partition, so partitions are packed into shared
    tasks once every core has a task.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        math.ceil(num_partitions / PORTIONS_PER_FULL_TASK),
        min(num_partitions, num_cores),
    )
    return (
        rows.repartition(num_tasks, "portion")
        .groupBy("portion")
        .applyInArrow(func, schema)
    )


def concat_records(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate record arrays of the same dtype as raw bytes.

    A plain ``np.concatenate`` would copy field by field and change the fields' byte order.
    """
    return np.concatenate(
        [np.ascontiguousarray(array).view(np.uint8) for array in arrays]
    ).view(arrays[0].dtype)


def coalesce_record_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Combine record arrays into chunks, flushing at ``PACKING_BYTES``. Input arrays are never split."""
    buffer, buffered_bytes = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_bytes += array.nbytes
        if buffered_bytes >= PACKING_BYTES:
            yield concat_records(buffer)
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield concat_records(buffer)


def sort_and_deduplicate(
    records: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort records by key and drop adjacent duplicates.

    Return the records, a mask of the first record for each key, and a mask of the records that share their key.
    """
    records = records.take(argsort_hashes(records["key"]))
    repeated_key_idx = np.flatnonzero(~run_start_mask(records["key"]))
    duplicate_idx = repeated_key_idx[
        records.take(repeated_key_idx) == records.take(repeated_key_idx - 1)
    ]
    if len(duplicate_idx):
        records = records.take(np.delete(np.arange(len(records)), duplicate_idx))
    is_group_start = run_start_mask(records["key"])
    return records, is_group_start, ~(is_group_start & np.roll(is_group_start, -1))


def serialize_records(records: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Serialize each run of ``counts`` records into a blob. Spark transfers blobs much faster than arrays or rows."""
    offsets = (counts_to_offsets(counts) * records.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def count_serialized_records(
    blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> np.ndarray:
    """Return the number of records in each blob."""
    return pc.binary_length(blobs).to_numpy() // dtype.itemsize


def serialize_by_partition(
    records: np.ndarray, portion: np.ndarray, output_ids: np.ndarray
) -> pa.Array:
    """Serialize one blob per partition in ``output_ids``, where ``portion`` holds each record's partition ID."""
    order = np.argsort(
        portion.astype(np.min_scalar_type(output_ids[-1])), kind="stable"
    )
    return serialize_records(
        records.take(order),
        np.bincount(portion, minlength=output_ids[-1] + 1)[output_ids],
    )


def to_partition_blobs(records: np.ndarray, portion: np.ndarray) -> pa.Table:
    """Return one row per non-empty partition, with its ID in ``portion`` and its serialized records in ``parcel``."""
    nonempty_ids = np.flatnonzero(np.bincount(portion))
    blobs = (
        serialize_by_partition(records, portion, nonempty_ids)
        if len(nonempty_ids)
        else pa.array([], pa.binary())
    )
    return pa.table({"portion": nonempty_ids, "parcel": blobs})


def deserialize_records(blobs: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Deserialize all non-null blobs into a single record array."""
    return np.frombuffer(b"".join(blobs.drop_null().to_pylist()), dtype)


def _pack_records(records: np.ndarray, num_partitions: int) -> pa.RecordBatch:
    records, is_group_start, is_shared = sort_and_deduplicate(records)
    partition_ids = (
        np.where(is_group_start, records["key"], np.arange(len(records)))
        % num_partitions
    )
    nonempty_ids = np.flatnonzero(np.bincount(partition_ids))
    blobs = [
        serialize_by_partition(records[mask], partition_ids[mask], nonempty_ids)
        for mask in (is_shared, ~is_shared)
    ]
    return pa.record_batch([nonempty_ids, *blobs], ["portion", "shared", "lone"])


def _unpack_shared_records(blobs: pa.Table, dtype: np.dtype) -> pa.Table:
    shared, candidates = (
        np.frombuffer(b"".join(blobs[name].to_pylist()), dtype)
        for name in ("shared", "lone")
    )
    candidates, _, is_shared = sort_and_deduplicate(candidates)
    is_shared |= pc.is_in(
        pa.array(candidates["key"]), pa.array(shared["key"])
    ).to_numpy(zero_copy_only=False)
    return records_to_table(np.concatenate([shared, candidates[is_shared]]))


def records_to_table(records: np.ndarray) -> pa.Table:
    """Convert a record array to an Arrow table with one column per field."""

    def to_arrow_array(values: np.ndarray) -> pa.Array:
        if values.dtype.kind != "V":
            return pa.array(values.astype(values.dtype.newbyteorder("=")))
        buffers = [None, pa.py_buffer(values.tobytes())]
        return pa.Array.from_buffers(
            pa.binary(values.itemsize), len(values), buffers
        ).cast(pa.binary())

    return pa.table(
        {name: to_arrow_array(records[name]) for name in records.dtype.names}
    )


def find_shared_key_records(
    rows: DataFrame,
    record_factory: RecordFactory,
    dtype: np.dtype,
    schema: str,
    expected_records: float,
) -> DataFrame:
    """Return the records that share their 64-bit hash ``key`` with a different record.

    If such a record has exact duplicates, at least one copy is returned.

    ``record_factory`` converts batches of ``rows`` into arrays of ``dtype``, and ``schema`` is the equivalent Spark
    schema. Each row yields many records and few of them match, so they are shuffled as binary blobs.
    ``expected_records`` sizes the shuffle and does not affect which records are found.

    To avoid hot keys, only one record per key in each chunk is partitioned by key. The rest are already known to
    share a key and are distributed evenly. Each task sorts ``rows`` by the first column, which must uniquely
    identify a row, so that a retried task partitions the records the same way.
    """
    num_tasks = estimate_task_count(
        rows.sparkSession, expected_records * dtype.itemsize
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in coalesce_record_arrays(record_factory(batches)):
            yield _pack_records(records, num_tasks * PORTIONS_PER_TASK)

    def unpack_partition(blobs: pa.Table) -> pa.Table:
        return _unpack_shared_records(blobs, dtype)

    return (
        rows.sortWithinPartitions(rows.columns[0])
        .mapInArrow(pack_batches, "portion long, shared binary, lone binary")
        .repartition(num_tasks, "portion")
        .groupBy("portion")
        .applyInArrow(unpack_partition, schema)
    )


def salt_by_key(
    rows: DataFrame,
    key: Sequence[str],
    member_column: str,
    part_size: int,
    weight: Column | None = None,
) -> DataFrame:
    """Salt each key's rows by a hash of ``member_column`` into buckets of up to roughly ``part_size`` rows.

    Adds ``parts``, the key's bucket count, and ``part``, the zero-based salt. If ``weight`` is given, each row counts
    as that many rows. ``rows`` is scanned twice.
    """
    group_size = F.count("*") if weight is None else F.sum(weight)
    num_buckets = F.ceil(group_size / part_size).alias("parts")
    hot_keys_df = stored(
        rows.groupBy(*key).agg(num_buckets).filter(F.col("parts") > 1), "oversized"
    )
    joined_df = rows.join(hot_keys_df, list(key), "left").fillna({"parts": 1})
    return joined_df.withColumn(
        "part", F.pmod(F.xxhash64(*key, member_column), "parts")
    )


def collect_salted_groups(
    rows: DataFrame,
    key: Sequence[str],
    member_column: str,
    part_size: int,
    weight: Column | None = None,
) -> DataFrame:
    """Return one row per :func:`salt_by_key` bucket, with its sorted ``members``."""
    salted_df = salt_by_key(rows, key, member_column, part_size, weight)
    return salted_df.groupBy(*key, "parts", "part").agg(
        F.sort_array(F.collect_list(member_column)).alias("members")
    )

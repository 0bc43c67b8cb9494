"""Pair records with the earliest one that has their key, without unpacking them into rows.

1. Tasks gather records into *packs*, and send the earliest of each key in a pack to the key's portion. The later
   ones are dealt out evenly, so no key is hot.
2. A portion answers each parcel with one row at most: its records whose key is shared, and the earliest of each key.
3. The answers to a pack meet again, so records that were made together are worked on together.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from clicktide.llm.arrays import argsort_hashes, run_start_mask, segment_ids
from clicktide.llm.grouping import (
    RecordFactory,
    sort_and_deduplicate,
    apply_per_partition,
    deserialize_records,
    coalesce_record_arrays,
    concat_records,
    count_serialized_records,
    serialize_by_partition,
    estimate_partition_count,
)

_REQUEST_COLUMNS = ["shared", "lone", "later"]
_REQUEST_SCHEMA = "portion long, pack long, shared binary, lone binary, later binary"
_RESPONSE_SCHEMA = "portion long, firsts binary, earliest binary, later binary"
# A pack's number is that of its task, followed by this many bits for its place in the task.
_POSITION_BITS = 32


def find_earliest_indices(records: np.ndarray) -> np.ndarray:
    """For each of the records, which are sorted by key, the place of the one whose bytes after that key are least."""
    key_no = np.cumsum(run_start_mask(records["key"])) - 1
    left = np.arange(len(records))
    for column in records.view(">u8").reshape(-1, records.itemsize // 8).T[1:]:
        values = column[left].astype(np.uint64)
        numbers = key_no[left]
        left = left[
            values
            == np.minimum.reduceat(values, np.flatnonzero(run_start_mask(numbers)))[
                numbers
            ]
        ]
    return left[run_start_mask(key_no[left])][key_no]


def _pack_requests(records: np.ndarray, pack: int, portions: int) -> pa.RecordBatch:
    records, _, is_shared = sort_and_deduplicate(records)
    shared, lone = records.compress(is_shared), records.compress(~is_shared)
    is_first = find_earliest_indices(shared) == np.arange(len(shared))
    shared, later = shared.compress(is_first), shared.compress(~is_first)
    evenly = pack + np.arange(len(later)) * portions // max(len(later), 1)
    addresses = [address % portions for address in (shared["key"], lone["key"], evenly)]
    used = np.flatnonzero(np.bincount(np.concatenate(addresses)))
    parcels = [
        serialize_by_partition(kind, address, used)
        for kind, address in zip((shared, lone, later), addresses)
    ]
    return pa.record_batch(
        [used, np.full(len(used), pack), *parcels],
        ["portion", "pack", *_REQUEST_COLUMNS],
    )


def _build_responses(parcels: pa.Table, layout: np.dtype) -> pa.Table:
    sent = pa.chunked_array(parcels["shared"].chunks + parcels["lone"].chunks)
    records = deserialize_records(sent, layout)
    is_lone, row = np.divmod(
        segment_ids(count_serialized_records(sent, layout)), len(parcels)
    )
    order = argsort_hashes(records["key"])
    opens = run_start_mask(records["key"][order])
    order = order[~(opens & np.roll(opens, -1)) | (is_lone[order] == 0)]

    records = records.take(order)
    places = find_earliest_indices(records)
    words = records.view(np.uint64).reshape(-1, layout.itemsize // 8)
    has_another = (words != words.take(places, axis=0)).any(axis=1) | (
        is_lone[order] == 0
    )
    shared = np.flatnonzero(np.bincount(places, has_another)[places])
    row, rows = row[order[shared]], np.arange(len(parcels))
    firsts, earliest = (
        serialize_by_partition(records.take(chosen), row, rows)
        for chosen in (shared, places[shared])
    )
    answers = pa.table(
        {
            "portion": parcels["pack"],
            "firsts": firsts,
            "earliest": earliest,
            "later": parcels["later"],
        }
    )
    return answers.filter(
        pc.or_(pc.not_equal(firsts, b""), pc.not_equal(parcels["later"], b""))
    )


def apply_with_earliest(
    rows: DataFrame,
    make_records: RecordFactory,
    layout: np.dtype,
    expected_records: float,
    step: Callable[[np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``step`` to the records whose ``key`` belongs to a different one too, and to the earliest for each.

    ``make_records`` turns batches of ``rows`` into arrays of ``layout``: a 64-bit hash ``key``, then a multiple of
    eight bytes whose order tells which record is earlier. The shared records of one such array reach ``step`` in
    the same call, and of copies at least one does. ``expected_records`` only sizes the shuffles.

    Tasks sort ``rows`` by the first column, which must identify a row, so that a repeated task makes the same packs.
    """
    portions = estimate_partition_count(expected_records * layout.itemsize)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pack, records in enumerate(
            coalesce_record_arrays(make_records(batches)),
            TaskContext.get().partitionId() << _POSITION_BITS,
        ):
            yield _pack_requests(records, pack, portions)

    def receive(answers: pa.Table) -> pa.Table:
        firsts, earliest, later = (
            deserialize_records(answers[name], layout)
            for name in ("firsts", "earliest", "later")
        )
        places = pc.index_in(pa.array(later["key"]), pa.array(firsts["key"])).to_numpy()
        return step(
            concat_records([firsts, later]),
            concat_records([earliest, earliest.take(places)]),
        )

    sent = rows.sortWithinPartitions(rows.columns[0]).mapInArrow(send, _REQUEST_SCHEMA)
    answers = apply_per_partition(
        sent,
        portions,
        lambda parcels: _build_responses(parcels, layout),
        _RESPONSE_SCHEMA,
    )
    return apply_per_partition(answers, portions, receive, schema)

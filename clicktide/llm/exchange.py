"""Multi-hop shuffles of serialized records between logical partitions, with a row count linear in the data size."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clicktide.llm.grouping import (
    PARCEL_SCHEMA,
    apply_per_partition,
    deserialize_records,
    estimate_partition_count,
    to_partition_blobs,
)

# Maximum number of partitions that one partition sends blobs to in a single shuffle.
MAX_FAN_OUT = 256


@dataclass(frozen=True)
class Exchange:
    """A multi-hop shuffle over partitions whose IDs have ``hops`` digits in base ``fan_out``.

    An all-to-all shuffle would need a quadratic number of blobs. Instead, each hop sets one digit of a record's
    partition ID to the matching digit of its destination, so each partition emits at most ``fan_out`` blobs per hop.
    """

    fan_out: int
    hops: int

    @classmethod
    def sized_for(cls, total_bytes: float) -> "Exchange":
        """Create an exchange with enough partitions for ``total_bytes`` of records, using the fewest hops."""
        num_partitions = estimate_partition_count(total_bytes)
        hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= num_partitions)
        return cls(min(math.ceil(num_partitions ** (1 / hops)), MAX_FAN_OUT), hops)

    @property
    def portions(self) -> int:
        """The number of partitions. A record's destination is its partition key modulo this value."""
        return self.fan_out**self.hops

    def send(
        self, records: np.ndarray, source_partition: int, key_field: str, hop: int = 0
    ) -> pa.Table:
        """Serialize records into blobs routed one hop from ``source_partition`` toward the one in ``key_field``."""
        stride = self.fan_out**hop
        blobs = to_partition_blobs(records, records[key_field] // stride % self.fan_out)
        digit_deltas = (
            blobs["portion"].to_numpy() - source_partition // stride % self.fan_out
        )
        return pa.table(
            {
                "portion": source_partition + digit_deltas * stride,
                "parcel": blobs["parcel"],
            }
        )

    def delivered(
        self, blobs_df: DataFrame, dtype: np.dtype, key_field: str, hop: int = 1
    ) -> DataFrame:
        """Run the remaining hops, until every record is in a blob assigned to its destination partition."""

        def forward(blobs: pa.Table) -> pa.Table:
            return self.send(
                deserialize_records(blobs["parcel"], dtype),
                blobs["portion"][0].as_py(),
                key_field,
                hop,
            )

        if hop == self.hops:
            return blobs_df
        return self.delivered(
            apply_per_partition(blobs_df, self.portions, forward, PARCEL_SCHEMA),
            dtype,
            key_field,
            hop + 1,
        )

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktide.llm import grouping
from clicktide.llm.grouping import collect_salted_groups, find_shared_key_records
from tests.support import assert_rows

RECORD_DTYPE = np.dtype([("key", "<i8"), ("owner", "<i8")])


@pytest.mark.parametrize(
    "portion_bytes, tasks", [(grouping.PORTION_BYTES, 8), (6_000, 20)]
)
def test_finds_shared_key_records_within_and_across_tasks(
    spark, monkeypatch, portion_bytes, tasks
):
    def make_records(batches):
        for batch in batches:
            yield np.rec.fromarrays([batch["key"], batch["owner"]], RECORD_DTYPE).view(
                RECORD_DTYPE, np.ndarray
            )

    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.xxhash64(F.col("id") % 25_000))
    df = spark.range(0, 30_000, 1, 5).select(
        F.col("id").alias("owner"), key.alias("key")
    )
    all_records = [(row.key, row.owner) for row in df.collect()]
    key_counts = Counter(key for key, _ in all_records)
    monkeypatch.setattr(grouping, "PORTION_BYTES", portion_bytes)
    actual = find_shared_key_records(
        df.union(df),
        make_records,
        RECORD_DTYPE,
        "key long, owner long",
        expected_records=60_000,
    )
    assert actual.rdd.getNumPartitions() == tasks
    assert_rows(
        actual.distinct(),
        [record for record in all_records if key_counts[record[0]] > 1],
    )


def test_salting_bounds_group_size_for_hot_key(spark):
    df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    )
    groups = collect_salted_groups(df, ["key"], "id", part_size=200).collect()
    assert sorted(member for group in groups for member in group.members) == list(
        range(30_000)
    )
    assert max(len(group.members) for group in groups) < 300

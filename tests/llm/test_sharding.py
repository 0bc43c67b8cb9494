import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clicktide.llm import queries
from clicktide.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from clicktide.runtime import create_small_dataframe
from tests.llm.corpus import (
    make_docs,
    make_edge_case_rows,
    collect_dicts,
    with_clashing_columns,
)
from tests.support import (
    assert_rows,
    assert_results_equal,
    get_physical_plan,
    tables_at,
)


def slots_by_shard(rows):
    slots = defaultdict(list)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
    return slots


def ids_in_order(sharded_df):
    return [
        row["doc_id"]
        for row in sorted(
            collect_dicts(sharded_df), key=lambda row: (row["shard"], row["slot"])
        )
    ]


def test_fisher_yates_matches_sequential_swaps(spark):
    buckets = create_small_dataframe(
        spark,
        list(enumerate([1, 2, 3, 4, 5, 8, 9, 100, 20_000])),
        "bucket long, size long",
    )
    draws = F.expr(
        "transform(sequence(0, size - 1), step -> pmod(xxhash64(7, bucket, step), step + 1))"
    )
    for bucket in collect_dicts(
        fisher_yates(buckets, seed=7).withColumn("draws", draws)
    ):
        permutation = list(range(bucket["size"]))
        for step, draw in enumerate(bucket["draws"]):
            permutation[step], permutation[draw] = permutation[draw], permutation[step]
        assert bucket["places"] == np.argsort(permutation).tolist()


def test_bucket_permutations_are_uniformly_distributed(spark):
    buckets = spark.range(12_000).select(
        F.col("id").alias("bucket"), F.lit(4).cast("long").alias("size")
    )
    permutation_counts = Counter(
        tuple(bucket["places"])
        for bucket in collect_dicts(fisher_yates(buckets, seed=0))
    )
    assert len(permutation_counts) == 24 and all(
        410 < count < 590 for count in permutation_counts.values()
    )


def test_shuffle_order_is_random_and_determined_by_seed(spark):
    docs = make_docs(spark, [(doc_id, "same") for doc_id in range(3000)])
    sharded_df = shuffle_into_shards(docs, 7, bucket_bytes=10_000)
    shuffled_ids = ids_in_order(sharded_df)
    assert sorted(shuffled_ids) == list(range(3000))
    assert abs(np.corrcoef(shuffled_ids, range(3000))[0, 1]) < 0.06
    assert np.mean(np.diff(shuffled_ids) > 0) == pytest.approx(0.5, abs=0.02)
    assert shuffled_ids == ids_in_order(
        shuffle_into_shards(docs.repartition(11), 7, bucket_bytes=10_000)
    )
    assert shuffled_ids != ids_in_order(
        shuffle_into_shards(docs, 7, seed=1, bucket_bytes=10_000)
    )
    assert not any(
        keyword in get_physical_plan(sharded_df)
        for keyword in ("Python", "Arrow", "Broadcast")
    )


def test_writes_every_row_once_to_balanced_shards(spark, tmp_path):
    docs = with_clashing_columns(
        make_docs(
            spark,
            make_edge_case_rows()
            + [(5, "copy")] * 200
            + [(n, "x") for n in range(400)],
        )
    )
    sharded_df = write_shards(
        docs.withColumns({"Shard": F.lit("mine"), "slot": F.lit(None)}),
        str(tmp_path / "out"),
        5,
    )
    assert_results_equal(sharded_df.drop("shard", "slot"), docs)

    rows = collect_dicts(sharded_df)
    assert (
        sorted(map(sorted, slots_by_shard(rows).values()))
        == [list(range(122))] * 2 + [list(range(123))] * 3
    )
    assert (
        max(Counter(row["shard"] for row in rows if row["text"] == "copy").values())
        < 60
    )
    for file in (tmp_path / "out").glob("shard=*/*.parquet"):
        assert np.all(np.diff(pq.read_table(file, columns=["slot"])["slot"]) > 0)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, count):
    rows = collect_dicts(
        write_shards(
            make_docs(spark, [(n, None) for n in range(count)]),
            str(tmp_path / "out"),
            24,
        )
    )
    assert list(slots_by_shard(rows).values()) == [[0]] * count


def test_query_reports_sizes_and_checksums_of_written_rows(spark):
    data_dir = tables_at("sf0.001")
    actual = queries.shuffled_shards(spark, data_dir).toArrow()
    texts = [
        (row["doc_id"], row["text"].encode())
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]
    expected = [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts]
    assert_rows(actual.select(["doc_id", "size", "text_crc32"]), expected)
    assert sorted(slots_by_shard(actual.to_pylist())) == list(range(24))

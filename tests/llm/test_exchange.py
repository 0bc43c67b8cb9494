import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktide.llm import exchange, grouping, passage_variants
from clicktide.llm.alignment import PassageDedupConfig
from clicktide.llm.earliest import apply_with_earliest
from clicktide.llm.exchange import Exchange
from clicktide.llm.grouping import records_to_table
from clicktide.runtime import SHUFFLE_PARTITIONS_SETTING, session_settings
from tests.llm.corpus import random_words
from tests.support import assert_rows


def make_templated_excerpts(spark, count):
    """Create synthetic excerpts by filling one template with random values."""
    rng, rows = random.Random(0), []
    for doc_index in range(count):
        text = random_words(60, "template")
        text[20], text[40] = f"a{rng.randrange(50)}", f"b{rng.randrange(50)}"
        text = " ".join(text).encode()
        rows.append((doc_index.to_bytes(12, "big"), 0, len(text), text))
    return spark.createDataFrame(
        rows, "doc_key binary, start int, end int, text binary"
    )


def test_shingle_totals_block_count_is_independent_of_shuffle_partitions(
    spark, monkeypatch
):
    excerpts = make_templated_excerpts(spark, 200).withColumn("is_gone", F.lit(False))
    original_totals = passage_variants._totals

    def count_blocks(num_partitions):
        block_count = spark.sparkContext.accumulator(0)

        def totals_spy(blocks, *args):
            output_blocks = original_totals(blocks, *args)
            block_count.add(len(output_blocks))
            return output_blocks

        monkeypatch.setattr(passage_variants, "_totals", totals_spy)
        with session_settings(spark, {SHUFFLE_PARTITIONS_SETTING: str(num_partitions)}):
            assert (
                passage_variants._build_shingle_profiles(
                    excerpts, PassageDedupConfig()
                ).count()
                == 200
            )
        return block_count.value

    assert 0 < count_blocks(2) == count_blocks(16)


@pytest.mark.parametrize(
    "portions", [0, 1, 2, 256, 257, 10_000, 65_536, 65_537, 3_000_000]
)
def test_shuffle_block_count_scales_linearly_with_partitions(portions):
    sized_exchange = Exchange.sized_for(portions * grouping.PORTION_BYTES)
    assert max(portions, 1) <= sized_exchange.portions <= 1.2 * max(portions, 1)
    assert sized_exchange.fan_out <= exchange.MAX_FAN_OUT and sized_exchange.hops <= 3
    records = np.arange(-5000, 5000).view([("key", "<i8")])
    assert (
        len(sized_exchange.send(records, sized_exchange.portions - 1, "key"))
        == sized_exchange.fan_out
    )


def test_multi_hop_exchange_finds_same_variants_as_single_hop(spark, monkeypatch):
    excerpts = make_templated_excerpts(spark, 100)
    empty_passages = spark.createDataFrame([], passage_variants.PASSAGE_SCHEMA)
    single_hop = passage_variants.with_variant_passages(
        empty_passages, excerpts, PassageDedupConfig()
    ).collect()
    monkeypatch.setattr(Exchange, "sized_for", lambda _: Exchange(fan_out=3, hops=3))
    multi_hop = passage_variants.with_variant_passages(
        empty_passages, excerpts, PassageDedupConfig()
    ).collect()
    assert single_hop and sorted(multi_hop) == sorted(single_hop)


def test_pairs_shared_key_records_with_earliest_within_and_across_tasks(spark):
    record_dtype = np.dtype([("key", "<i8"), ("owner", ">i8")])

    def make_records(batches):
        for batch in batches:
            yield np.rec.fromarrays([batch["key"], batch["owner"]], record_dtype).view(
                record_dtype, np.ndarray
            )

    def pair_with_earliest(records, earliest):
        return records_to_table(records).append_column(
            "first", records_to_table(earliest)["owner"]
        )

    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.xxhash64(F.col("id") % 25_000))
    df = spark.range(0, 30_000, 1, 5).select(
        F.col("id").alias("owner"), key.alias("key")
    )
    owners_by_key = defaultdict(list)
    for row in df.orderBy("owner").collect():
        owners_by_key[row.key].append(row.owner)
    actual = apply_with_earliest(
        df.union(df),
        make_records,
        record_dtype,
        2e7,
        pair_with_earliest,
        "key long, owner long, first long",
    )
    expected = [
        (key, owner, owners[0])
        for key, owners in owners_by_key.items()
        if len(owners) > 1
        for owner in owners
    ]
    assert_rows(actual.distinct(), expected)

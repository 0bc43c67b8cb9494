from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from clicktide.llm.mix_schedule import (
    MixSchedule,
    draw_counts,
    permute,
    allocate_budget,
)
from clicktide.llm.mixing import mix_sources
from clicktide.llm.queries import round_robin_weights
from tests.llm.corpus import (
    make_docs,
    make_edge_case_rows,
    collect_dicts,
    split_words,
    with_clashing_columns,
)
from tests.support import assert_results_equal, in_order


def numbered_words(doc_id, count):
    return " ".join(f"{doc_id}:{index}" for index in range(count))


@pytest.mark.parametrize(
    "weights, limits, shares",
    [
        ([1, 2, 3], [100, 100, 100], [10, 20, 30]),
        ([1, 2, 3], [100, 25, 6], [29, 25, 6]),
        ([1, 0, 3], [100, 100, 0], [60, 0, 0]),
        ([1, 1], [5, 7], [5, 7]),
    ],
)
def test_redistributes_budget_above_source_limits(weights, limits, shares):
    assert allocate_budget(Fraction(60), weights, limits) == shares


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_each_key_produces_a_valid_permutation(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert (
        size < 1000
        or max(abs(np.corrcoef([first, second, np.arange(size)])[0, 1:])) < 0.1
    )


def test_draw_counts_meet_quotas_with_multinomial_variance():
    counts = np.array(
        list(
            draw_counts(
                np.array([150_000, 50_000, 7, 0]), 100, np.random.default_rng(0)
            )
        )
    )
    assert counts.sum(axis=0).tolist() == [150_000, 50_000, 7, 0]
    assert counts.sum(axis=1).tolist() == [100] * 2000 + [7]
    assert counts[:-1, 0].var() == pytest.approx(100 * 0.75 * 0.25, rel=0.1)


def test_schedule_meets_word_quotas_without_repeating_blocks_within_an_epoch():
    schedule = MixSchedule(
        np.array([1005, 1000, 3, 0, 50]), np.array([2500, 333, 9, 0, 0]), 10, 16, seed=0
    )
    shards = [shard for group in schedule.groups() for shard in schedule.slots(*group)]
    slots = pa.Table.from_batches(shards).to_pandas()
    assert slots.groupby("source_no")["length"].sum().to_dict() == {
        0: 2500,
        1: 333,
        2: 9,
    }
    assert not slots.duplicated(["source_no", "epoch", "block"]).any()
    assert sorted(slots["shard"] * 16 + slots["slot"]) == list(range(len(slots)))


def test_word_counts_match_across_usage_blocks_and_documents(spark):
    rows = [
        (
            n,
            numbered_words(n, n % 37),
            ["hot", "hot", "hot", None][n % 4] if n > 5 else "rare",
        )
        for n in range(300)
    ]
    docs = with_clashing_columns(make_docs(spark, rows))
    options = {
        "weights": {"hot": 1, None: 2, "rare": 3},
        "block_words": 16,
        "shard_blocks": 20,
    }
    mix = mix_sources(docs, **options)
    usage = collect_dicts(mix.usage())
    blocks = collect_dicts(mix.blocks())
    documents = collect_dicts(mix.documents())

    remaining_budget = sum(n % 37 for n in range(300)) - 3 * 15
    targets = {"rare": 45, "hot": remaining_budget / 3, None: 2 * remaining_budget / 3}
    assert {row["source"]: row["target"] for row in usage} == pytest.approx(targets)
    for source, target in targets.items():
        assert sum(row["taken"] for row in usage if row["source"] == source) == round(
            target
        )

    word_counts = Counter(word for block in blocks for word in block["text"].split())
    assert word_counts == Counter(
        word for row in documents for word in row["text"].split()
    )
    assert max(word_counts.values()) == 3
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert all(row["taken"] == words_per_doc[row["doc_id"]] for row in usage)
    assert (
        all(row["text"] in rows[row["doc_id"]][1] for row in documents)
        and list(documents[0]) == docs.columns
    )
    assert all(block["n_words"] == len(block["text"].split()) <= 16 for block in blocks)
    # Only the last block of an epoch can be partial. The sources are sampled for 3, 2.7 and 0.4 epochs.
    assert sum(block["n_words"] < 16 for block in blocks) <= 3 + 3 + 1
    assert_results_equal(
        mix_sources(docs.repartition(7), **options).usage(), mix.usage()
    )


def test_mix_accounts_for_all_edge_case_rows(spark):
    rows = make_edge_case_rows()
    docs = make_docs(spark, rows)
    assert round_robin_weights(docs) == {"": 1, "books": 2, "web": 3, None: 1}
    mix = mix_sources(docs, {"books": 1, "web": 1, None: 1})
    usage = collect_dicts(mix.usage())
    expected_sizes = [(doc_id, len(split_words(text))) for doc_id, text, _ in rows]
    assert in_order((row["doc_id"], row["size"]) for row in usage) == in_order(
        expected_sizes
    )
    assert all(
        row["taken"] == 3 * row["size"]
        for row in usage
        if row["source"] in ("web", None)
    )
    assert [
        (row["source_size"], row["target"], row["taken"])
        for row in usage
        if row["source"] == ""
    ] == [(None, 0, 0)]
    assert sum(row["taken"] for row in usage) == sum(row["size"] for row in usage)
    upsampled_rows = [
        (row["doc_id"], row["text"])
        for row in collect_dicts(mix.documents())
        if row["source"] != "books"
    ]
    assert in_order(upsampled_rows) == in_order(
        [row[:2] for row in rows if row[2] in ("web", None) and split_words(row[1])] * 3
    )


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(make_docs(spark, []), {})
    assert (
        collect_dicts(mix.usage())
        == collect_dicts(mix.blocks())
        == collect_dicts(mix.documents())
        == []
    )

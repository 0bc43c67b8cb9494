import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktide.llm import documents, passage_variants
from clicktide.llm.alignment import extract_shingles, find_similar_passages
from clicktide.llm.arrays import mix_bits
from clicktide.llm.compact_windows import (
    compact_windows,
    find_overlaps_at_depth,
    find_overlapping_sets,
)
from clicktide.llm.substring_dedup import PassageDedupConfig, drop_duplicate_passages
from tests.llm.corpus import (
    make_docs,
    make_edge_case_rows,
    collect_dicts,
    split_words,
    with_clashing_columns,
    random_words,
)
from tests.support import in_order

PASSAGE = random_words(120, "passage")


def replace_every_nth_word(passage, n, seed):
    return [
        f"edit{seed}x{pos}" if pos % n == n // 2 else word
        for pos, word in enumerate(passage)
    ]


def embed_passage(passage, seed):
    prefix = random_words(40 + seed % 30, f"before {seed}")
    suffix = random_words(35, f"after {seed}")
    return " ".join([*prefix, f"café{seed}", *passage, f"then{seed}", *suffix])


def filled(template, slots):
    return " ".join(slots.get(pos, word) for pos, word in enumerate(template))


def removed_by_all_pairs(target, sources):
    passages = (
        span
        for source in sources
        for span in find_similar_passages(target, source, 46, 0.8)
    )
    return {pos for start, end in passages for pos in range(start, end + 4)}


def long_range_shingle_sets(shingles):
    return {
        (a, b): set(shingles[a:b])
        for a, b in combinations(range(len(shingles) + 1), 2)
        if b - a >= 46
    }


def positions_in_similar_ranges(target, sources):
    candidates = [
        candidate
        for source in sources
        if set(target) & set(source)
        for candidate in long_range_shingle_sets(source).values()
    ]
    return {
        pos
        for (start, end), passage in long_range_shingle_sets(target).items()
        if any(
            len(passage & candidate) / len(passage | candidate) >= 0.8
            for candidate in candidates
        )
        for pos in range(start, end + 4)
    }


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=25), min_size=1, max_size=3),
    st.integers(1, 8),
)
def test_each_long_subsequence_maps_to_one_window_rooted_at_min_hash(sequences, width):
    hashed = [mix_bits(np.array(sequence, np.uint64)) for sequence in sequences]
    lengths = np.array([len(sequence) for sequence in sequences])
    (windows,) = compact_windows(
        np.concatenate(hashed), lengths, width, np.ones(1, np.uint64)
    )
    for index, tokens in enumerate(hashed):
        sequence_windows = windows[1:, windows[0] == index].T
        for start in range(len(tokens)):
            for end in range(start + width, len(tokens) + 1):
                roots = [
                    root
                    for left, root, right in sequence_windows
                    if left <= start <= root < end <= right
                ]
                assert tokens[roots].tolist() == [tokens[start:end].min()]


@pytest.mark.parametrize("tokens", [np.arange(100_000), np.zeros(100_000)])
def test_window_count_is_bounded_even_for_repetitive_text(tokens):
    (windows,) = compact_windows(
        mix_bits(tokens.astype(np.uint64)),
        np.array([len(tokens)]),
        49,
        np.ones(1, np.uint64),
    )
    assert windows.shape[1] < 1.1 * 2 * len(tokens) / 50


@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 6))), st.integers(1, 4))
def test_interval_join_finds_points_with_min_overlap_depth(intervals, depth):
    starts, lengths = np.array(intervals, int).reshape(-1, 2).T
    stops = starts + lengths
    actual = {
        point
        for a, b in zip(*find_overlaps_at_depth(starts, stops, depth))
        for point in range(starts[a], stops[b])
    }
    assert actual == {
        point
        for point in range(30)
        if ((starts <= point) & (point < stops)).sum() >= depth
    }


@given(
    st.lists(st.tuples(st.integers(0, 20), st.integers(1, 6)), max_size=12),
    st.integers(1, 4),
)
def test_interval_join_finds_all_overlapping_sets(intervals, size):
    starts, lengths = np.array(intervals, int).reshape(-1, 2).T
    stops = starts + lengths
    subsets = map(list, combinations(range(len(starts)), size))
    expected = [
        members for members in subsets if starts[members].max() < stops[members].min()
    ]
    assert (
        sorted(map(sorted, find_overlapping_sets(starts, stops, size).tolist()))
        == expected
    )


@pytest.mark.parametrize("seed", range(15))
def test_verified_passages_are_similar_and_cover_exact_runs(seed):
    rng, source = random.Random(seed), random_words(70, seed)
    target = [
        token
        for word in source
        for token in rng.choices([[word], [], ["x"], [word, "y"]], [40, 1, 1, 1])[0]
    ]
    target, source = (
        extract_shingles(" ".join(words).encode(), 3) for words in (target, source)
    )
    matches = list(find_similar_passages(target, source, 15, 0.8))
    source_sets = [
        set(source[start:end])
        for start in range(len(source))
        for end in range(start + 15, len(source) + 1)
    ]
    for passage in (set(target[start:end]) for start, end in matches):
        assert (
            max(
                len(passage & candidate) / len(passage | candidate)
                for candidate in source_sets
            )
            >= 0.8
        )
    for run_start in range(len(target) - 14):
        if set(target[run_start : run_start + 15]) in source_sets:
            assert any(
                start <= run_start and run_start + 15 <= end for start, end in matches
            )


def test_removes_only_later_duplicates_of_a_passage(spark):
    cases = {
        1: (PASSAGE, 0),
        2: ([word.upper() for word in PASSAGE], 120),
        3: (PASSAGE[10:60], 50),
        4: (PASSAGE[10:59], 0),
        5: (replace_every_nth_word(PASSAGE, 48, 5)[:96], 96),
        6: (replace_every_nth_word(PASSAGE, 12, 6), 0),
        7: (random_words(60, "own") * 2, 0),
        **{doc_id: (PASSAGE[30:100], 70) for doc_id in range(100, 400)},
        9010: (random_words(200_000, "long")[-70:], 70),
    }
    rows = make_edge_case_rows() + [
        (doc_id, embed_passage(passage, doc_id), "web")
        for doc_id, (passage, _) in cases.items()
    ]
    result = collect_dicts(
        drop_duplicate_passages(with_clashing_columns(make_docs(spark, rows)))
    )

    by_id = {row["doc_id"]: row for row in result}
    for doc_id, (passage, n_removed) in cases.items():
        assert by_id[doc_id]["n_removed_words"] == n_removed, doc_id
        assert split_words(by_id[doc_id]["text"]) == split_words(
            embed_passage([] if n_removed else passage, doc_id)
        )
    assert [by_id[doc_id]["source_doc_ids"] for doc_id in (1, 2, 399, 9010)] == [
        [],
        [1],
        [1],
        [9006],
    ]
    unchanged = [
        (row["doc_id"], row["text"]) for row in result if row["doc_id"] not in cases
    ]
    assert in_order(unchanged) == in_order(row[:2] for row in make_edge_case_rows())


def test_recall_is_high_at_similarity_threshold(spark):
    # Changing one word in 50 leaves 41 of 51 shingles in common and no exact run longer than 25 words.
    originals = [
        (seed, embed_passage(random_words(50, seed), seed)) for seed in range(300)
    ]
    near_duplicates = [
        (
            seed + 300,
            embed_passage(
                replace_every_nth_word(random_words(50, seed), 50, seed), seed + 300
            ),
        )
        for seed in range(300)
    ]
    result = collect_dicts(
        drop_duplicate_passages(make_docs(spark, originals + near_duplicates))
    )
    assert not any(row["n_removed_words"] for row in result if row["doc_id"] < 300)
    assert sum(row["n_removed_words"] == 50 for row in result) >= 295


def test_finds_near_duplicates_when_shingles_first_appear_in_unrelated_docs(spark):
    passages = [random_words(96, seed) for seed in range(20)]
    shingles = [
        passage[start : start + 5] for passage in passages for start in range(92)
    ]
    near_duplicates = [
        replace_every_nth_word(passage, 48, seed)
        for seed, passage in enumerate(passages)
    ]
    rows = [
        (doc_id, embed_passage(passage, doc_id))
        for doc_id, passage in enumerate(shingles + passages + near_duplicates)
    ]
    result = collect_dicts(drop_duplicate_passages(make_docs(spark, rows)))

    removed = {
        row["doc_id"]: (row["n_removed_words"], row["source_doc_ids"])
        for row in result
        if row["spans"]
    }
    assert removed == {doc_id: (96, [doc_id - 20]) for doc_id, _ in rows[-20:]}


def test_removes_exact_duplicates_when_earlier_docs_contain_all_fragments(spark):
    passages = [random_words(52, seed) for seed in range(10)]
    fragments = [
        passage[start : start + 30] for passage in passages for start in (0, 22)
    ]
    rows = [
        (doc_id, embed_passage(passage, doc_id))
        for doc_id, passage in enumerate(fragments + passages + passages)
    ]
    result = collect_dicts(drop_duplicate_passages(make_docs(spark, rows)))

    doc_ids_by_shingle = defaultdict(set)
    for row in result:
        for shingle in extract_shingles(row["text"].encode(), 50):
            doc_ids_by_shingle[shingle].add(row["doc_id"])
    assert max(map(len, doc_ids_by_shingle.values())) == 1
    sources = {row["doc_id"]: row["source_doc_ids"] for row in result if row["spans"]}
    assert sources == {doc_id: [doc_id - 10] for doc_id in range(30, 40)}


@pytest.mark.parametrize("first_two_together", [False, True])
def test_earlier_less_similar_variant_does_not_mask_near_duplicate(
    spark, first_two_together
):
    # Synthetic templates. The last two variants share 51 of 61 shingles, and each shares 46 of 66 with the first.
    rows = []
    for seed in range(20):
        variant_slots = [
            {20: f"a{a}x{seed}", 40: f"b{b}x{seed}"}
            for a, b in [(1, 1), (2, 2), (2, 3)]
        ]
        first, second, third = (
            filled(random_words(60, seed), slots) for slots in variant_slots
        )
        if first_two_together:
            first, second = "", " ".join(
                [first, *random_words(200, f"between {seed}"), second]
            )
        rows += enumerate([first, second, third], 3 * seed)
    result = collect_dicts(drop_duplicate_passages(make_docs(spark, rows)))

    removed = {
        row["doc_id"]: (row["n_removed_words"], row["source_doc_ids"])
        for row in result
        if row["spans"]
    }
    assert removed == {doc_id: (60, [doc_id - 1]) for doc_id in range(2, 60, 3)}


def test_templated_passage_removal_covers_all_pairs_baseline(spark):
    # Synthetic templates with varying slot cardinality. The first has enough variants to span several blocks.
    rng, texts = random.Random(0), []
    for template, positions, cardinality, n_variants in [
        (random_words(60, "crowded"), (20, 40), 400, 700),
        (random_words(70, "rare values"), (2, 22, 42, 62), 30, 80),
        (random_words(150, "long"), range(7, 150, 13), 2, 80),
        (random_words(40, "repeated") * 2, (15, 30, 45, 60), 4, 60),
    ]:
        for _ in range(n_variants):
            texts.append(
                filled(
                    template,
                    {
                        pos: f"slot{pos}x{rng.randrange(cardinality)}"
                        for pos in positions
                    },
                )
            )
    rng.shuffle(texts)
    result = collect_dicts(
        drop_duplicate_passages(make_docs(spark, enumerate(texts))).orderBy("doc_id")
    )

    shingles = [extract_shingles(text.encode(), 5) for text in texts]
    for doc_id, (text, row) in enumerate(zip(texts, result, strict=True)):
        target = shingles[doc_id]
        sources = shingles[:doc_id]
        spans = [
            range(*(len(text[:offset].split()) for offset in span.values()))
            for span in row["spans"]
        ]
        removed = set().union(*spans)
        expected = removed_by_all_pairs(target, sources)
        assert expected <= removed, doc_id
        # Part of a repetitive text can align better than the whole, so allow extra removals within similar ranges.
        assert removed == expected or removed <= positions_in_similar_ranges(
            target, sources
        ), doc_id


def test_template_variants_share_sources_without_replication(spark, monkeypatch):
    # Synthetic variants of one template, each of which must be compared with most of the earlier ones.
    rng = random.Random(1)
    template = random_words(60, "shared")
    partner_counts = []
    original_stored = passage_variants.stored
    variant_slots = [
        {pos: f"slot{pos}x{rng.randrange(400)}" for pos in (20, 40)} for _ in range(700)
    ]
    texts = [filled(template, slots).encode() for slots in variant_slots]
    rows = [
        (index.to_bytes(12, "big"), 0, len(text), text)
        for index, text in enumerate(texts)
    ]

    def spy_stored(df, purpose):
        stored_df = original_stored(df, purpose)
        if purpose == "partners":
            partner_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(passage_variants, "stored", spy_stored)
    excerpts_df = spark.createDataFrame(
        rows, "doc_key binary, start int, end int, text binary"
    )
    empty_df = spark.createDataFrame([], passage_variants.PASSAGE_SCHEMA)
    assert not passage_variants.with_variant_passages(
        empty_df, excerpts_df, PassageDedupConfig()
    ).isEmpty()
    assert len(partner_counts) == 2 and 0 < partner_counts[1] <= len(texts)


def test_duplicate_passages_do_not_materialize_one_row_per_window(spark, monkeypatch):
    row_counts = []
    original_materialize = documents.materialize

    def spy_materialize(df, purpose):
        materialized_df = original_materialize(df, purpose)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(documents, "materialize", spy_materialize)
    rows = [
        (doc_id, embed_passage(random_words(2000, doc_id % 10), doc_id))
        for doc_id in range(30)
    ]
    result = collect_dicts(
        drop_duplicate_passages(make_docs(spark, rows)).orderBy("doc_id")
    )
    assert [row["n_removed_words"] for row in result] == [0] * 10 + [2000] * 20
    assert max(row_counts) <= 10 * len(rows)


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert collect_dicts(drop_duplicate_passages(make_docs(spark, []))) == []
    with pytest.raises(ValueError):
        PassageDedupConfig(hashes=2, min_matches=3)

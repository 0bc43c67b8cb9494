import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktide.llm import queries, queries_sql
from clicktide.llm.arrays import counts_to_offsets
from clicktide.llm.decontamination import compute_benchmark_overlap, decontaminate
from clicktide.llm.fm_index import FMIndex, WaveletTree, build_suffix_array
from clicktide.runtime import create_small_dataframe
from tests.llm.corpus import (
    fold,
    make_docs,
    make_edge_case_rows,
    random_text,
    collect_dicts,
    with_clashing_columns,
    random_words,
)
from tests.support import (
    assert_rows,
    assert_results_equal,
    in_order,
    get_physical_plan,
    run_sql,
    tables_at,
)

SEQUENCES = st.lists(st.integers(0, 2) | st.integers(0, 300), max_size=150)
QUESTION = random_words(20, "question")
ANSWER = random_words(15, "answer")
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION)),
    (10, "Also: " + " ".join(QUESTION[:14])),
    (10, " ".join(ANSWER)),
    (3, "Écho, deux mots"),
    (4, "la " * 14),
    (None, "nameless item"),
    (5, None),
    (6, "?!"),
]
DOCS = [
    (1, " ".join(QUESTION).upper(), "web"),
    (2, "Voilà \U0001f600 " + ",\n".join(QUESTION[5:18]) + ". End", "web"),
    (3, " ".join(QUESTION[:12]), "web"),
    (4, " ".join(QUESTION[12:]), "web"),
    (5, " ".join(ANSWER[:13] + random_words(247, 5)), "web"),
    (6, " ".join(random_words(248, 6) + ANSWER[:13]), "web"),
    (7, " ".join(ANSWER + QUESTION), "web"),
    (8, "écho deux mots; Écho DEUX mots, Écho deux motsx", "web"),
    (9, "la " * 40 + "a nameless_item", "web"),
]


def make_benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


def overlap_by_brute_force(text, items):
    def tokenize(raw_text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(raw_text))

    doc_tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
        width = min(len(item), 13)
        ngrams = {
            tuple(item[start : start + width]) for start in range(len(item) - width + 1)
        }
        for start in range(len(doc_tokens) if width else 0):
            if tuple(doc_tokens[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(doc_tokens),
        len(hit_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_tokens),
    )


@given(SEQUENCES)
def test_suffixes_are_sorted(sequence):
    terminated = [symbol + 1 for symbol in sequence] + [0]
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )


@given(SEQUENCES.filter(len))
def test_wavelet_tree_rank_counts_earlier_occurrences(sequence):
    tree = WaveletTree(np.array(sequence))
    positions = np.arange(len(sequence))
    expected_ranks = [
        sequence[:position].count(symbol) for position, symbol in enumerate(sequence)
    ]
    assert [actual.tolist() for actual in tree.symbol_and_rank(positions)] == [
        sequence,
        expected_ranks,
    ]
    final_ranks = tree.rank(np.array(sequence), np.full(len(sequence), len(sequence)))
    assert final_ranks.tolist() == list(map(sequence.count, sequence))


@settings(deadline=None)
@given(
    SEQUENCES,
    st.lists(st.lists(st.integers(-1, 3), min_size=1, max_size=5), min_size=1),
    st.integers(1, 20),
)
def test_fm_index_locates_every_occurrence(sequence, phrases, sample_interval):
    index = FMIndex(np.array(sequence, int), sample_interval)
    lengths = np.array([len(phrase) for phrase in phrases])
    matches = zip(
        *index.search(np.concatenate(phrases), counts_to_offsets(lengths)[:-1], lengths)
    )
    positions = {
        phrase_id: sorted(index.locate(np.arange(first, first + count)))
        for phrase_id, first, count in matches
    }
    for phrase_id, phrase in enumerate(phrases):
        expected = [
            start
            for start in range(len(sequence))
            if sequence[start : start + len(phrase)] == phrase
        ]
        assert positions.get(phrase_id, []) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 1500, "block_bytes": 200}])
def test_overlap_matches_brute_force_across_shard_and_block_sizes(spark, sizes):
    rows = (
        DOCS
        + make_edge_case_rows()
        + [(10, f"{random_text(30_000, 10)} {' '.join(ANSWER)}", None)]
    )
    docs, benchmark = map(
        with_clashing_columns,
        (make_docs(spark, rows), make_benchmark(spark, BENCHMARK_ITEMS * 2)),
    )
    overlaps = collect_dicts(compute_benchmark_overlap(docs, benchmark, **sizes))
    actual = [
        (r["doc_id"], r["n_words"], r["n_hit"], tuple(r["item_ids"]), r["contaminated"])
        for r in overlaps
    ]
    assert in_order(actual) == in_order(
        (doc_id, *overlap_by_brute_force(text, BENCHMARK_ITEMS))
        for doc_id, text, _ in rows
    )

    spans = {row["doc_id"]: row["spans"] for row in overlaps}
    span_texts = {
        doc_id: [
            text.encode()[span["start"] : span["end"]].decode()
            for span in spans[doc_id]
        ]
        for doc_id, text, _ in DOCS
    }
    assert span_texts[2] == [",\n".join(QUESTION[5:18])]
    assert span_texts[7] == [" ".join(ANSWER + QUESTION)]
    assert span_texts[8] == ["Écho DEUX mots"]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    rows = [*DOCS[2:6], (20, None), (20, None)]
    docs = with_clashing_columns(make_docs(spark, rows))
    benchmark = make_benchmark(spark, BENCHMARK_ITEMS)
    clean_docs = decontaminate(docs, benchmark)
    assert_results_equal(clean_docs, docs.filter("doc_id != 5"))
    assert (
        "Exchange" not in get_physical_plan(clean_docs)
        and get_physical_plan(clean_docs).count("ArrowEvalPython") == 1
    )

    trimmed_docs = decontaminate(docs, benchmark, cut_lesser_hits=True).select(
        "doc_id", "text"
    )
    assert_rows(
        trimmed_docs,
        [
            DOCS[2][:2],
            DOCS[3][:2],
            (6, random_text(248, 6) + " "),
            (20, None),
            (20, None),
        ],
    )


def test_overlap_handles_empty_docs_or_benchmark(spark):
    assert (
        collect_dicts(
            compute_benchmark_overlap(
                make_docs(spark, []), make_benchmark(spark, BENCHMARK_ITEMS)
            )
        )
        == []
    )
    assert collect_dicts(
        compute_benchmark_overlap(make_docs(spark, DOCS[:1]), make_benchmark(spark, []))
    ) == [
        {
            "doc_id": 1,
            "n_words": 20,
            "n_hit": 0,
            "item_ids": [],
            "spans": [],
            "contaminated": False,
        }
    ]


def test_contamination_query_matches_reference_sql(spark):
    tables = tables_at("sf0.01")
    assert_results_equal(
        queries.benchmark_contamination(spark, tables),
        run_sql(queries_sql.BENCHMARK_CONTAMINATION, tables),
    )

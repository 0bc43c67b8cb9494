import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clicktide.llm import queries, queries_sql
from clicktide.llm.quality import (
    QualityThresholds,
    filter_by_quality,
    train_quality_model,
    with_quality,
)
from clicktide.llm.quality_model import (
    SparseFeatures,
    QualityModel,
    fit_calibrated,
    fit_logistic,
)
from clicktide.runtime import create_small_dataframe
from clicktide.sources.tables import read_table
from tests.llm.corpus import (
    make_docs,
    make_edge_case_rows,
    random_text,
    collect_dicts,
    split_words,
    with_clashing_columns,
)
from tests.support import (
    assert_rows,
    assert_results_equal,
    get_physical_plan,
    run_sql,
    tables_at,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
ZERO_WEIGHT_MODEL = QualityModel(np.zeros((1 << 10) + 1))


def metrics_by_brute_force(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * len(repeated_indices) > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
        base_failed,
    )


def make_labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, quality int")


def test_metrics_match_brute_force(spark):
    rows = make_edge_case_rows() + [
        (1, "a a a a", "web"),
        (2, "x y z\n\n \nx y z\n\n \nx y z \nx y z\r\n<#*$%&|>", "web"),
        (3, random_text(49, 3), "web"),
        (4, random_text(50, 4), "web"),
        (
            5,
            f"{random_text(15, 5)} {random_text(30, 'between')} {random_text(15, 5)}",
            "web",
        ),
        (
            6,
            f"{random_text(15, 5)} {random_text(29, 'between')} {random_text(15, 5)}",
            "web",
        ),
    ]
    scored_df = with_quality(
        with_clashing_columns(make_docs(spark, rows)), ZERO_WEIGHT_MODEL
    )
    expected = [(doc_id, *metrics_by_brute_force(text)) for doc_id, text, _ in rows]
    assert_rows(
        scored_df.select(*METRIC_COLUMNS, "kept", "row"),
        [(*row, not row[-1], "mine") for row in expected],
    )
    assert [row[-1] for row in expected[-4:]] == [True, False, False, True]


def test_filter_returns_unmodified_rows_without_shuffle(spark):
    docs = with_clashing_columns(
        make_docs(spark, [(1, random_text(50, 1)), (1, random_text(50, 1)), (2, None)])
    )
    filtered_df = filter_by_quality(docs, ZERO_WEIGHT_MODEL)
    assert_results_equal(filtered_df, docs.filter("doc_id = 1"))
    assert (
        "Exchange" not in get_physical_plan(filtered_df)
        and get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert (
        collect_dicts(
            filter_by_quality(docs, ZERO_WEIGHT_MODEL, QualityThresholds(keep=0.51))
        )
        == []
    )


def test_fit_logistic_recovers_true_coefficients():
    rng, n_rows = np.random.default_rng(0), 50_000
    values = rng.normal(size=(n_rows, 2))
    targets = rng.random(n_rows) < 1 / (1 + np.exp(-(values @ [2, -1] + 0.5)))
    features = SparseFeatures(
        np.arange(n_rows).repeat(2), np.tile([0, 1], n_rows), values.ravel(), n_rows
    )
    assert fit_logistic([(features, targets.astype(float))], 2, 1e-3) == pytest.approx(
        [2, -1, 0.5], abs=0.06
    )


def test_probabilities_are_calibrated_to_noisy_labels():
    def make_texts(seeds):
        """Return one text per seed, deliberately corrupting those with even seeds."""
        return pa.array(
            [
                (
                    random_text(30, n)
                    if n % 2
                    else random_text(30, n).upper().replace(" ", "!! ")
                )
                for n in seeds
            ]
        )

    seeds = np.arange(1500)
    labels = np.random.default_rng(0).random(len(seeds)) < np.where(seeds % 2, 0.8, 0.1)
    held_out_probs = fit_calibrated(make_texts(seeds), labels, seeds % 3).probabilities(
        make_texts(range(2000, 2400))
    )
    assert (held_out_probs[::2].mean(), held_out_probs[1::2].mean()) == pytest.approx(
        (0.1, 0.8), abs=0.06
    )


def test_scores_are_independent_of_batching():
    model = QualityModel(np.random.default_rng(0).normal(size=(1 << 10) + 1))
    texts = ["one two two", "two two three", None, "", "é", random_text(200, 1)]
    unbatched_probs = [
        model.probabilities(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert model.probabilities(pa.array(texts)).tolist() == unbatched_probs


def test_model_is_accurate_and_calibrated_on_held_out_documents(spark):
    docs, labels = (
        read_table(spark, tables_at("sf0.1"), name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels.filter("doc_id % 2 = 0"), max_rows=400)
    held_out = docs.join(labels.filter("doc_id % 2 = 1"), "doc_id").toArrow()
    probs = model.probabilities(held_out["text"].combine_chunks())
    targets = held_out["quality"].to_numpy()
    assert np.mean((probs >= 0.5) == targets) > 0.98
    assert np.mean((probs - targets) ** 2) < 0.015
    assert probs.mean() == pytest.approx(targets.mean(), abs=0.02)


def test_training_sample_respects_limits_regardless_of_partitioning(spark):
    docs = make_docs(spark, [(doc_id, "x" * 100) for doc_id in range(30)])
    labels = make_labels(spark, [(doc_id, 1) for doc_id in range(60)])
    # With n labels, all positive, the predicted probability is (n + 1) / (n + 2), which reveals the sample size.
    for limits, sample_size in (({"max_rows": 8}, 8), ({"max_bytes": 350}, 3)):
        model = train_quality_model(docs.repartition(5), labels, **limits)
        assert model.probabilities(pa.array(["any"])) == pytest.approx(
            (sample_size + 1) / (sample_size + 2), abs=1e-3
        )


def test_long_texts_do_not_exhaust_sample_byte_budget(spark):
    docs = make_docs(
        spark, [(doc_id, "x" * (10 if doc_id % 2 else 900)) for doc_id in range(40)]
    )
    model = train_quality_model(
        docs, make_labels(spark, [(doc_id, 1) for doc_id in range(40)]), max_bytes=1000
    )
    assert model.probabilities(pa.array(["any"])) == pytest.approx(21 / 22, abs=1e-3)


def test_handles_edge_case_labels_and_empty_input(spark):
    docs = with_clashing_columns(make_docs(spark, make_edge_case_rows(1000)))
    conflicting_labels = make_labels(
        spark, [(9001, 0), (9007, 1), (9007, 0), (9004, None), (None, 1), (77, 1)]
    )
    assert train_quality_model(docs, conflicting_labels).probabilities(
        pa.array(["any"])
    ) == pytest.approx(0.25, abs=1e-3)
    prior_only_model = train_quality_model(make_docs(spark, []), make_labels(spark, []))
    assert prior_only_model.probabilities(pa.array(["any"])).tolist() == [0.5]
    assert collect_dicts(with_quality(make_docs(spark, []), prior_only_model)) == []


def test_query_matches_reference_sql(spark):
    data_dir = tables_at("sf0.01")
    assert_results_equal(
        queries.quality_verdicts(spark, data_dir).select(METRIC_COLUMNS),
        run_sql(queries_sql.QUALITY_MEASURES, data_dir),
    )

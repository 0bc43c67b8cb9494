import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from clicktide.runtime import create_small_dataframe
from tests.llm.corpus import (
    make_docs,
    make_edge_case_rows,
    random_text,
    collect_dicts,
    split_words,
    tokenizer_file,
    with_clashing_columns,
)
from tests.support import assert_rows


def make_corrupted_text(seed):
    """Return synthetic, deliberately corrupted text."""
    return random_text(80, seed).upper().replace(" ", "!! ### ")


def write_tables(spark, data_dir, rows, labels, benchmark_items):
    with_clashing_columns(make_docs(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_small_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_small_dataframe(
        spark, benchmark_items, "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = [(n, random_text(100, n), "aab"[n % 3]) for n in range(30)]
    low_quality = [
        *((n, make_corrupted_text(n), "a") for n in range(30, 45)),
        (45, random_text(20, 45), "a"),
        (46, None, "a"),
    ]
    near_duplicate = (50, random_text(100, 3).replace(" ", "  ", 1), "a")
    contaminated = (51, f"{random_text(80, 51)} {random_text(20, 'test')}", "a")
    labels = [(n, int(n < 30)) for n in range(10, 40)]
    docs = write_tables(
        spark,
        tmp_path,
        [*clean, *low_quality, near_duplicate, contaminated],
        labels,
        [(1, random_text(20, "test"))],
    )

    input_columns, results = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        results[name] = collect_dicts(docs)

    for name, extra_ids in (
        ("quality", [50, 51]),
        ("near_dedup", [51]),
        ("decontamination", []),
    ):
        assert sorted(row["doc_id"] for row in results[name]) == [
            *range(30),
            *extra_ids,
        ]
    mixed_rows = results["mixing"]
    assert Counter(
        row["source"] for row in mixed_rows for _ in split_words(row["text"])
    ) == {"a": 1000, "b": 2000}
    assert all(row["n_chars"] == len(row["text"]) for row in mixed_rows)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoded_docs = [
        np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        for row in mixed_rows
    ]
    expected = [
        (row["doc_id"], len(token_ids), zlib.crc32(token_ids))
        for row, token_ids in zip(mixed_rows, encoded_docs)
    ]
    assert_rows(docs.select("doc_id", "n_tokens", "ids_crc32"), expected)


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    docs = write_tables(
        spark,
        tmp_path,
        make_edge_case_rows(),
        [(None, None)],
        [(None, None), (1, "one")],
    )
    counts = {
        name: len(collect_dicts(stage(spark, docs, str(tmp_path))))
        for name, stage in corpus_pipeline.STAGES
    }
    assert counts.pop("mixing") > 3 * 8
    assert counts == {
        "quality": 7,
        "near_dedup": 9,
        "decontamination": 12,
        "token_output": 13,
    }


def test_empty_input_returns_no_tokens(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert collect_dicts(corpus_pipeline.run(spark, str(tmp_path))) == []

import pytest

from clicktide.llm import cli
from clicktide.llm.token_output import read_tokens
from clicktide.runtime import create_small_dataframe
from tests.llm.corpus import random_text, collect_dicts, tokenizer_file


def test_commands_chain_end_to_end(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    # This is a fake credential for the test.
    text_with_secret = f"token=q7Zk2Pw9 {random_text(60, 5)}"
    texts = [
        random_text(60, 0),
        random_text(60, 0),
        f"{random_text(300, 2)} {random_text(60, 0)}",
        random_text(60, 3),
        "short",
        text_with_secret,
    ]
    pages = [
        (doc_id, "web", f"<nav>Home</nav><p>{text}")
        for doc_id, text in enumerate(texts)
    ]
    create_small_dataframe(
        spark, pages, "doc_id long, source string, html string"
    ).write.parquet(f"{tmp_path}/pages")
    create_small_dataframe(spark, [(0, 1)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels"
    )
    create_small_dataframe(
        spark, [(0, random_text(60, 3))], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/items")

    input_dir = "pages"
    for name, *options in (
        ("extract",),
        ("filter-quality", "--labels", f"{tmp_path}/labels"),
        ("dedup-documents",),
        ("dedup-passages",),
        ("dedup-lines",),
        ("decontaminate", "--benchmark", f"{tmp_path}/items"),
        ("mix", "--weight", "web", "1", "--share", "2"),
    ):
        cli.main(
            [
                name,
                *options,
                "--input",
                f"{tmp_path}/{input_dir}",
                "--output",
                f"{tmp_path}/{name}",
            ]
        )
        input_dir = name
    input_args = ["--input", f"{tmp_path}/mix"]
    cli.main(["find-secrets", *input_args, "--output", f"{tmp_path}/secrets"])
    cli.main(["shard", *input_args, "--target", f"{tmp_path}/shards", "--shards", "2"])
    cli.main(
        [
            "tokenize",
            *input_args,
            "--target",
            f"{tmp_path}/tokens",
            "--tokenizer",
            tokenizer_file(),
            "--end-id",
            "2",
        ]
    )

    sharded = sorted(
        (row["doc_id"], row["text"])
        for row in collect_dicts(spark.read.parquet(f"{tmp_path}/shards"))
    )
    assert sharded == sorted(
        [(0, texts[0]), (2, random_text(300, 2) + " "), (5, texts[5])] * 2
    )
    assert (
        spark.read.parquet(f"{tmp_path}/secrets").select("doc_id", "verdict").collect()
        == [(5, "live")] * 2
    )
    assert read_tokens(spark, f"{tmp_path}/tokens").count() == 6


@pytest.mark.parametrize(
    "name", [command.run.__name__.replace("_", "-") for command in cli.COMMANDS]
)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert "--input" in capsys.readouterr().out

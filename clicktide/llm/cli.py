"""Command-line interface for the corpus operators: ``python -m clicktide.llm``."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clicktide.cli.declaring import Option, command, required_option, flag_option
from clicktide.cli.shared import OUTPUT_OPTIONS, write_or_show
from clicktide.llm import decontamination, mixing, quality, simhash, token_output
from clicktide.llm.html_extraction import with_main_text
from clicktide.llm.line_dedup import drop_duplicate_lines
from clicktide.llm.line_similarity import LineDedupConfig
from clicktide.llm.secret_scan import scan_secrets
from clicktide.llm.sharding import write_shards
from clicktide.llm.substring_dedup import PassageDedupConfig, drop_duplicate_passages
from clicktide.runtime import build_session

DOCUMENTS = required_option("--input", "Parquet documents")
TARGET = required_option("--target", "new folder to write to")
SEED = Option("--seed", "chooses the random order", type=int, default=0)


def _documents(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.parquet(args.input)


@command(
    required_option("--input", "Parquet web pages with a column html"), *OUTPUT_OPTIONS
)
def extract(spark: SparkSession, args: Namespace) -> None:
    """Extract the main article text from web pages."""
    write_or_show(with_main_text(spark.read.parquet(args.input)).drop("html"), args)


@command(
    DOCUMENTS,
    required_option("--labels", "Parquet labels: doc_id, and quality 0 or 1"),
    Option(
        "--keep-from",
        "least probability of being good",
        type=float,
        default=quality.QualityThresholds.keep,
    ),
    Option(
        "--training-rows",
        "most labelled documents to learn from",
        type=int,
        default=quality.MAX_TRAINING_ROWS,
    ),
    Option(
        "--training-bytes",
        "most text to learn from",
        type=int,
        default=quality.MAX_TRAINING_BYTES,
    ),
    *OUTPUT_OPTIONS,
)
def filter_quality(spark: SparkSession, args: Namespace) -> None:
    """Keep the documents that pass the base rules and a classifier trained on the labelled ones."""
    docs = _documents(spark, args)
    model = quality.train_quality_model(
        docs, spark.read.parquet(args.labels), args.training_rows, args.training_bytes
    )
    write_or_show(
        quality.filter_by_quality(
            docs, model, quality.QualityThresholds(keep=args.keep_from)
        ),
        args,
    )


@command(
    DOCUMENTS,
    Option(
        "--max-distance", "most differing bits", type=int, default=simhash.MAX_DISTANCE
    ),
    *OUTPUT_OPTIONS,
)
def dedup_documents(spark: SparkSession, args: Namespace) -> None:
    """Keep one document from each cluster of near-duplicates."""
    write_or_show(
        simhash.drop_near_duplicates(
            _documents(spark, args), max_distance=args.max_distance
        ),
        args,
    )


@command(
    DOCUMENTS,
    Option(
        "--min-words",
        "length of the shortest passage",
        type=int,
        default=PassageDedupConfig.min_words,
    ),
    Option(
        "--threshold",
        "least Jaccard similarity",
        type=float,
        default=PassageDedupConfig.threshold,
    ),
    *OUTPUT_OPTIONS,
)
def dedup_passages(spark: SparkSession, args: Namespace) -> None:
    """Remove exact and near-duplicates of passages in earlier documents."""
    write_or_show(
        drop_duplicate_passages(
            _documents(spark, args),
            PassageDedupConfig(args.min_words, threshold=args.threshold),
        ),
        args,
    )


@command(
    DOCUMENTS,
    Option(
        "--threshold",
        "least Jaccard similarity",
        type=float,
        default=LineDedupConfig.threshold,
    ),
    *OUTPUT_OPTIONS,
)
def dedup_lines(spark: SparkSession, args: Namespace) -> None:
    """Remove exact and near-duplicates of earlier lines."""
    write_or_show(
        drop_duplicate_lines(
            _documents(spark, args), LineDedupConfig(threshold=args.threshold)
        ),
        args,
    )


@command(
    DOCUMENTS,
    required_option("--benchmark", "Parquet test items: item_id and text"),
    flag_option(
        "--cut-lesser-hits", "also cut benchmark text out of the documents that stay"
    ),
    *OUTPUT_OPTIONS,
)
def decontaminate(spark: SparkSession, args: Namespace) -> None:
    """Drop documents that consist of at least one-twentieth benchmark text."""
    benchmark = spark.read.parquet(args.benchmark)
    write_or_show(
        decontamination.decontaminate(
            _documents(spark, args), benchmark, args.cut_lesser_hits
        ),
        args,
    )


@command(
    DOCUMENTS,
    Option(
        "--repository",
        "the column that names a document's repository",
        default="doc_id",
    ),
    Option("--owner", "the column that names its owner", default="source"),
    *OUTPUT_OPTIONS,
)
def find_secrets(spark: SparkSession, args: Namespace) -> None:
    """Locate credentials in documents and classify each as a copied example or likely live."""
    scanned = scan_secrets(_documents(spark, args), args.repository, args.owner)
    write_or_show(scanned.selectExpr("doc_id", "inline(secrets)"), args)


@command(
    DOCUMENTS,
    required_option(
        "--weight",
        "a source to mix in; may be repeated",
        nargs=2,
        metavar=("SOURCE", "WEIGHT"),
        action="append",
    ),
    Option(
        "--share", "size of the mix as a multiple of the input", type=float, default=1
    ),
    Option("--block-words", "length of a block", type=int, default=mixing.BLOCK_WORDS),
    flag_option("--as-blocks", "give one row for each block instead of documents"),
    SEED,
    *OUTPUT_OPTIONS,
)
def mix(spark: SparkSession, args: Namespace) -> None:
    """Upsample or downsample each source to its target share of the word count."""
    weights = {source: float(weight) for source, weight in args.weight}
    docs = _documents(spark, args)
    mixed = mixing.mix_sources(
        docs, weights, args.share, block_words=args.block_words, seed=args.seed
    )
    write_or_show(mixed.blocks() if args.as_blocks else mixed.documents(), args)


@command(DOCUMENTS, TARGET, required_option("--shards", "how many", type=int), SEED)
def shard(spark: SparkSession, args: Namespace) -> None:
    """Write the documents in random order as shards of equal row counts."""
    write_shards(_documents(spark, args), args.target, args.shards, seed=args.seed)


@command(
    DOCUMENTS,
    TARGET,
    required_option("--tokenizer", "a JSON file of the tokenizers library"),
    required_option("--end-id", "the id that ends each document", type=int),
    flag_option(
        "--by-word",
        "encode each distinct word once; for tokenizers that drop white space",
    ),
)
def tokenize(spark: SparkSession, args: Namespace) -> None:
    """Write the documents as compressed token files."""
    token_output.write_tokens(
        _documents(spark, args), args.target, args.tokenizer, args.end_id, args.by_word
    )


COMMANDS = (
    extract,
    filter_quality,
    dedup_documents,
    dedup_passages,
    dedup_lines,
    decontaminate,
    find_secrets,
    mix,
    shard,
    tokenize,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    parser = ArgumentParser(
        prog="python -m clicktide.llm",
        description="Prepare a text corpus for training.",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for subcommand in COMMANDS:
        subcommand.add_to(subparsers)
    args = parser.parse_args(argv)
    args.run(build_session(f"clicktide.llm {args.command}"), args)

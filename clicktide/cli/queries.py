"""Commands for running predefined queries and ad hoc SQL."""

from argparse import Namespace

from pyspark.sql import SparkSession

from clicktide.cli.declaring import Option, command, required_option
from clicktide.cli.shared import OUTPUT_OPTIONS, write_or_show
from clicktide.operators.basics import ask_sql
from clicktide.plans.catalog import get_all_queries, describe_queries


@command(
    Option(
        "name", "one of the queries below", choices=get_all_queries(), metavar="NAME"
    ),
    required_option("--data-dir", "folder that holds the tables"),
    *OUTPUT_OPTIONS,
    epilog=describe_queries(),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of tables. See this command's help for the available queries."""
    write_or_show(get_all_queries()[args.name](spark, args.data_dir), args)


@command(
    Option("statement", "the question in Spark SQL"),
    required_option(
        "--view",
        "a Parquet table to ask; may be repeated",
        nargs=2,
        metavar=("NAME", "PATH"),
        action="append",
    ),
    *OUTPUT_OPTIONS,
)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query on archives and other Parquet tables."""
    write_or_show(
        ask_sql(
            args.statement, {name: spark.read.parquet(path) for name, path in args.view}
        ),
        args,
    )

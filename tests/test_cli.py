import json

import pytest
from pyspark.errors import AnalysisException

from clicktide import cli
from clicktide.jobs.session_upkeep import numbered_session_table, timed_session_table
from clicktide.operators.messages import decode
from clicktide.plans import behaviour_sql, sessions_sql, streams_sql
from clicktide.plans.catalog import get_all_queries
from clicktide.sinks.archive import append_events
from clicktide.sources.tables import SITE_EVENT_SCHEMA
from tests.support import (
    assert_results_equal,
    at,
    make_messages,
    payload,
    collect_sorted_rows,
    run_sql,
    tables_at,
)


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Run a CLI command on the test SparkSession and return its stdout. Options set to True are passed as flags."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(*args, **options):
        for name, value in options.items():
            args += (
                f"--{name.replace('_', '-')}",
                *([] if value is True else [str(value)]),
            )
        cli.main(args)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def data_dir():
    return tables_at("sf0.001")


def test_ingest_default_arguments():
    required_args = [
        "--topic",
        "t",
        "--checkpoints",
        "c",
        "--archive",
        "a",
        "--database",
        "d",
    ]
    args = cli.build_parser().parse_args(["ingest", *required_args])
    assert (args.every, args.start_from, args.max_messages) == (
        "10 seconds",
        "latest",
        500,
    )
    assert (args.window_seconds, args.lateness, args.grain, args.writers) == (
        60,
        "30 seconds",
        "day",
        4,
    )


def test_ingest_works_without_database(spark, run, data_dir, tmp_path):
    topic, archive, totals = (
        str(tmp_path / name) for name in ("topic", "archive", "totals")
    )
    options = {
        "topic": topic,
        "checkpoints": tmp_path / "checkpoints",
        "start_from": "earliest",
        "until_done": True,
    }
    outbox_path = f"{data_dir}/outbox_events.parquet"
    run("publish", input=outbox_path, topic=topic)
    with pytest.raises(SystemExit, match="2"):
        run("ingest", archive=archive, **options)
    run("ingest", archive=archive, totals=totals, **options)
    run("compact-table", folder=totals, written_by="ingest")
    run("backfill-totals", archive=archive, totals=totals, only_differences=True)
    run("read-table", folder=totals, written_by="ingest", output=tmp_path / "current")
    assert_results_equal(
        spark.read.parquet(f"{tmp_path}/current"),
        run_sql(streams_sql.PUBLISH_CONSUME_ROUNDTRIP, data_dir),
    )

    run("compact-archive", archive=archive, target=tmp_path / "compact")
    run("publish", input=outbox_path, topic=topic)
    outputs = [
        run("catch-up-archive", topic=topic, archive=tmp_path / "compact")
        for _ in range(2)
    ]
    assert outputs == [
        f"{spark.read.parquet(outbox_path).count()} events added\n",
        "0 events added\n",
    ]


def test_model_commands(spark, run, data_dir, tmp_path):
    events_path = f"{data_dir}/site_events.parquet"

    def run_and_read_output(*args, **options):
        run(*args, output=tmp_path / args[-1], **options)
        return spark.read.parquet(str(tmp_path / args[-1]))

    statements = {
        "returns": behaviour_sql.RETURN_OUTCOMES,
        "purchases": behaviour_sql.PURCHASE_OUTCOMES,
        "next-events": behaviour_sql.NEXT_EVENT_OUTCOMES,
    }
    outcomes = {target: run_sql(sql, data_dir) for target, sql in statements.items()}
    for target, expected in outcomes.items():
        predictions = run_and_read_output(
            "predict", target, input=events_path, cutoff="2026-03-23"
        )
        assert_results_equal(predictions.select(expected.column_names), expected)
    metrics = run_and_read_output(
        "score-predictions", predictions=tmp_path / "returns", outcome="returned"
    ).first()
    assert metrics.predictions == outcomes["returns"].num_rows
    assert (
        run_and_read_output("segment-users", input=events_path, segments=3)
        .select("segment")
        .distinct()
        .count()
        == 3
    )


def test_automated_user_is_detected_and_can_be_excluded_from_dashboard(
    spark, run, tmp_path
):
    visits = [("monitor", 300 * i) for i in range(40)] + [
        ("ann", 0),
        ("ann", 7),
        (None, 9),
    ]
    rows = [
        (user, "view", f"{at(second):%Y-%m-%d %H:%M:%S}") for user, second in visits
    ]
    spark.createDataFrame(rows, SITE_EVENT_SCHEMA).write.parquet(f"{tmp_path}/events")
    run("find-automated-users", input=tmp_path / "events", output=tmp_path / "found")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/found").select("user_id", "signals")
    ) == [("monitor", "clockwork")]
    run(
        "refresh-dashboard",
        input=tmp_path / "events",
        dashboard=tmp_path / "people",
        only_people=True,
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/people").select("sessions", "total_events")
    ) == [(2, 3)]


def test_query_command_prints_or_writes_result(spark, run, data_dir, tmp_path):
    assert "click_count" in run("query", "count_filtered", data_dir=data_dir)
    run("query", "session_bounce", data_dir=data_dir, output=tmp_path / "result")
    assert_results_equal(
        spark.read.parquet(f"{tmp_path}/result"),
        run_sql(sessions_sql.SESSION_BOUNCE, data_dir),
    )


def test_sql_command_queries_named_views(spark, run, data_dir, tmp_path):
    statement = (
        "SELECT event_type, count(*) AS cnt FROM event_archive GROUP BY event_type"
    )
    run(
        "sql",
        statement,
        "--view",
        "event_archive",
        f"{data_dir}/event_archive.parquet",
        output=tmp_path / "answer",
    )
    assert_results_equal(
        spark.read.parquet(f"{tmp_path}/answer"), run_sql(statement, data_dir)
    )


def test_audits_and_compacts_archive_partitioned_by_second_with_kafka_column_names(
    spark, run, tmp_path
):
    events = decode(make_messages(spark, map(payload, range(3)))).filter(
        "msg_offset != 1"
    )
    renamed_df = events.withColumnsRenamed(
        {"msg_partition": "partition", "msg_offset": "offset"}
    )
    append_events(renamed_df, f"{tmp_path}/old", "second")
    run(
        "audit-archive",
        archive=tmp_path / "old",
        grain="second",
        output=tmp_path / "faults",
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/faults")) == [
        (0, 1, 1, "missing", 0)
    ]
    run(
        "compact-archive",
        archive=tmp_path / "old",
        grain="second",
        target=tmp_path / "new",
    )
    assert_results_equal(spark.read.parquet(f"{tmp_path}/new"), events)


def test_check_events_fails_when_invalid_rows_exceed_tolerance(run, data_dir):
    events_path = f"{data_dir}/site_events.parquet"
    expected = {
        name: failures
        for name, failures, _ in collect_sorted_rows(
            run_sql(sessions_sql.SITE_EVENT_QUALITY, data_dir)
        )
    }
    assert json.loads(run("check-events", input=events_path)) == expected
    with pytest.raises(SystemExit, match="too many rows fail null_user"):
        run("check-events", input=events_path, tolerate=0)


def test_invalid_input_raises_and_writes_no_output(run, data_dir, tmp_path):
    with pytest.raises(
        ValueError, match=r"lacks the columns \['event_time', 'event_type'\]"
    ):
        run(
            "refresh-dashboard",
            input=f"{data_dir}/session_store.parquet",
            dashboard=tmp_path / "dashboard",
        )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run(
            "screen-messages",
            topic=tmp_path / "mistyped",
            accepted=tmp_path / "a",
            quarantine=tmp_path / "q",
        )
    assert not list(tmp_path.iterdir())


def test_backfill_rejects_partition_shorter_than_window(run):
    with pytest.raises(SystemExit, match="only part of some windows"):
        run(
            "backfill-totals",
            archive="a",
            database="d",
            grain="second",
            folder="2026-03-02 10-00-00",
        )


@pytest.mark.parametrize(
    "name", [command.run.__name__.replace("_", "-") for command in cli.COMMANDS]
)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    help_text = capsys.readouterr().out
    assert help_text.startswith(f"usage: clicktide {name}")
    assert name != "query" or all(
        f"  {query}: " in help_text for query in get_all_queries()
    )

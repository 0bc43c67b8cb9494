"""Test that jobs write each record exactly once when tasks fail midway, as they do on executor loss."""

from itertools import count

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from clicktide.operators.messages import POSITION_COLUMNS
from clicktide.sources.archive import read_archive
from clicktide.sources.tables import read_table
from clicktide.sources.topics import FileTopic
from tests.support import assert_rows, assert_results_equal, tables_at

FAILURE_TRIGGER_ROW = 700


@pytest.fixture
def data_dir():
    return tables_at("sf0.001")


@pytest.fixture
def fragile(tmp_path):
    """Fail each task reading a given column at a fixed row of its first attempt, and assert that at least one failed."""
    failure_marker = tmp_path / "a-task-died"
    trigger_row = FAILURE_TRIGGER_ROW

    def inject_failure(df, column: str):
        row_counters = {}

        def fail_on_first_attempt(value):
            task = TaskContext.get()
            if (
                task.attemptNumber() == 0
                and next(row_counters.setdefault(task.taskAttemptId(), count()))
                == trigger_row
            ):
                failure_marker.touch()
                raise OSError("lost")
            return value

        return df.withColumn(
            column, F.udf(fail_on_first_attempt, df.schema[column].dataType)(column)
        )

    yield inject_failure
    assert failure_marker.exists()


def test_publish_has_no_gaps_or_duplicates_after_task_retry(
    spark, fragile, data_dir, tmp_path
):
    messages = read_table(spark, data_dir, "topic_messages")
    topic = FileTopic(spark, f"{tmp_path}/topic")
    topic.publish(fragile(messages, "payload"))
    assert_results_equal(topic.read().select("payload"), messages.select("payload"))
    assert_rows(
        topic.read().select(*POSITION_COLUMNS),
        [(i % 6, i // 6) for i in range(messages.count())],
    )

"""Test the options and records exchanged with the Kafka connector, using a fake data source."""

import json
import time
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from clicktide.runtime import session_settings
from clicktide.sources.topics import (
    BROKERS_SETTING,
    FileTopic,
    KafkaTopic,
    open_topic,
    create_temp_topic,
)
from clicktide.streaming.runner import start_foreach_batch
from tests.support import at, collect_sorted_rows

# Dummy broker address; nothing connects to it.
SERVERS = "broker.invalid:9092"


@pytest.fixture(scope="module")
def outbox(spark, tmp_path_factory):
    """Register a fake connector that emits its reader options as one message. Return the file that records writes."""
    output_path = str(tmp_path_factory.mktemp("kafka") / "sent.json")
    broker_time = at(0)

    class OptionsEchoReader(DataSourceReader):
        def __init__(self, options):
            self.message = (
                None,
                json.dumps(dict(options)).encode(),
                3,
                2**33,
                broker_time,
            )

        def read(self, partition):
            yield self.message

    class OptionsEchoStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.message = OptionsEchoReader(options).message

        def initialOffset(self):
            return {"read": 0}

        def read(self, start):
            return iter([self.message][start["read"] :]), {"read": 1}

    class RecordingWriter(DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def write(self, rows):
            records = [
                {name: bytes(value).decode() for name, value in row.asDict().items()}
                for row in rows
            ]
            Path(output_path).write_text(json.dumps([self.options, records]))
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "kafka_stand_in"

        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return OptionsEchoReader(self.options)

        def simpleStreamReader(self, schema):
            return OptionsEchoStreamReader(self.options)

        def writer(self, schema, overwrite):
            return RecordingWriter(self.options)

    spark.dataSource.register(FakeKafkaDataSource)
    return Path(output_path)


@pytest.fixture
def topic(spark, outbox, monkeypatch):
    monkeypatch.setattr("clicktide.sources.topics.KAFKA_FORMAT", "kafka_stand_in")
    return open_topic(spark, f"kafka://{SERVERS}/plays")


def capture_source_options(stream_df, checkpoint_dir) -> dict:
    received = []
    query = start_foreach_batch(
        stream_df,
        lambda df, _: received.extend(df.collect()),
        str(checkpoint_dir),
        "0 seconds",
    )
    query.processAllAvailable()
    query.stop()
    return json.loads(received[0].payload)


def test_open_topic_resolves_uri_to_kafka_or_file_topic(spark, topic):
    assert topic == KafkaTopic(spark, SERVERS, "plays", max_messages=500)
    assert open_topic(spark, "hdfs:///topics/plays") == FileTopic(
        spark, "hdfs:///topics/plays", max_messages=500
    )
    with pytest.raises(ValueError, match="kafka://servers/name"):
        open_topic(spark, f"kafka://{SERVERS}")


def test_temp_topic_uses_brokers_from_session_config(spark, topic, tmp_path):
    assert isinstance(create_temp_topic(spark), FileTopic)
    with session_settings(spark, {BROKERS_SETTING: SERVERS}):
        first = create_temp_topic(spark)
        second = create_temp_topic(spark)
    assert first.servers == SERVERS and first.name != second.name
    assert "maxoffsetspertrigger" not in capture_source_options(
        first.subscribe(str(tmp_path)), tmp_path / "output"
    )


def test_batch_read_maps_records_to_messages_and_limits_partition_size(topic):
    ((partition, offset, broker_time, options),) = collect_sorted_rows(topic.read())
    assert (partition, offset, broker_time) == (3, 2**33, at(0))
    expected = {
        "kafka.bootstrap.servers": SERVERS,
        "subscribe": "plays",
        "maxrecordsperpartition": "200000",
    }
    assert json.loads(options) == expected


def test_subscribe_limits_offsets_per_trigger_and_persists_starting_timestamp(
    topic, tmp_path
):
    earliest = capture_source_options(
        topic.subscribe(f"{tmp_path}/a", "earliest"), tmp_path / "a" / "output"
    )
    assert (earliest["startingoffsets"], earliest["maxoffsetspertrigger"]) == (
        "earliest",
        "500",
    )
    first, second = (
        capture_source_options(topic.subscribe(f"{tmp_path}/b"), tmp_path / "b" / name)
        for name in "xy"
    )
    assert first == second
    assert int(first["startingtimestamp"]) / 1000 == pytest.approx(time.time(), abs=120)


def test_publish_sends_payloads_without_key(spark, topic, outbox):
    topic.publish(spark.createDataFrame([(b"{}",)], "payload binary").coalesce(1))
    options, records = json.loads(outbox.read_text())
    assert options == {
        "kafka.bootstrap.servers": SERVERS,
        "kafka.acks": "all",
        "topic": "plays",
    }
    assert records == [{"value": "{}"}]

"""Message topics backed by Kafka or by files.

Both backends return ``msg_partition``, ``msg_offset``, ``broker_time`` and a binary ``payload``, so jobs can use
them interchangeably.
"""

import math
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktide import storage
from clicktide.operators.layout import with_row_index
from clicktide.sources.pacing import write_segments
from clicktide.sources.tables import MESSAGE_SCHEMA

KAFKA_FORMAT = "kafka"
# Maps Kafka source columns to this library's column names.
KAFKA_COLUMNS = {
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "broker_time",
    "value": "payload",
}
BROKERS_SETTING = "spark.clicktide.kafka.servers"
DEFAULT_PARTITIONS = 6
DEFAULT_MAX_MESSAGES = 500
START_POSITIONS = ("latest", "earliest")
# A Kafka partition's backlog is split into tasks of this size. A hot partition thus gets many tasks, while a
# small micro-batch uses only a few and writes only a few files to the archive.
MESSAGES_PER_TASK = 200_000


def _get_or_init_marker(
    spark: SparkSession, marker_dir: str, get_initial_value: Callable[[], int]
) -> int:
    """Return the integer persisted in ``marker_dir``, initializing it on first use."""
    if not storage.list_names(spark, marker_dir):
        storage.touch(spark, f"{marker_dir}/{get_initial_value()}")
    return int(storage.list_names(spark, marker_dir)[0])


def _resolve_start_position(
    spark: SparkSession,
    checkpoint_dir: str,
    start_from: str,
    get_latest: Callable[[], int],
) -> int:
    """Return a subscription's start position, where 0 is the beginning of the topic.

    The position is resolved on the first run and persisted with the checkpoints. All sinks of a job thus start at
    the same message, and a restart skips no messages, even if it happens before the first micro-batch.
    """
    if start_from not in START_POSITIONS:
        raise ValueError(
            f"unknown starting position {start_from!r}; choose from {START_POSITIONS}"
        )
    return _get_or_init_marker(
        spark,
        f"{checkpoint_dir}/subscribed-at",
        lambda: get_latest() if start_from == "latest" else 0,
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, read in micro-batches of at most ``max_messages``, if set. Requires the Spark Kafka connector."""

    spark: SparkSession
    servers: str
    name: str
    max_messages: int | None = DEFAULT_MAX_MESSAGES

    def _messages(self, reader, **options) -> DataFrame:
        kafka_reader = reader.format(KAFKA_FORMAT).option(
            "kafka.bootstrap.servers", self.servers
        )
        records = kafka_reader.load(
            subscribe=self.name, maxRecordsPerPartition=MESSAGES_PER_TASK, **options
        )
        return records.select(*KAFKA_COLUMNS).withColumnsRenamed(KAFKA_COLUMNS)

    def read(self) -> DataFrame:
        """Read all retained messages as a batch."""
        return self._messages(self.spark.read)

    def subscribe(self, checkpoint_dir: str, start_from: str = "latest") -> DataFrame:
        """Return a stream of messages. ``start_from`` applies only the first time ``checkpoint_dir`` is used."""
        start_ms = _resolve_start_position(
            self.spark, checkpoint_dir, start_from, lambda: time.time_ns() // 1_000_000
        )
        if start_ms:
            options = {
                "startingTimestamp": start_ms,
                "startingOffsetsByTimestampStrategy": "latest",
            }
        else:
            options = {"startingOffsets": "earliest"}
        if self.max_messages is not None:
            options["maxOffsetsPerTrigger"] = self.max_messages
        return self._messages(self.spark.readStream, **options)

    def publish(self, payloads: DataFrame) -> None:
        """Publish each ``payload`` without a key, at least once, and block until the brokers acknowledge them all."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "topic": self.name,
        }
        records = payloads.select(F.col("payload").alias("value"))
        records.write.format(KAFKA_FORMAT).mode("append").options(**options).save()


@dataclass(frozen=True)
class FileTopic:
    """A single-publisher topic stored as Parquet, with a numbered directory for each delivery (published batch).

    It is read in micro-batches of at most ``max_messages``, if set. A file stream can only read whole files, so the
    topic also stores its deliveries split into segments sized for each rate limit that a subscriber has used.
    """

    spark: SparkSession
    path: str
    partitions: int = DEFAULT_PARTITIONS
    max_messages: int | None = None

    def __post_init__(self):
        if self.max_messages is not None and self.max_messages < 1:
            raise ValueError("the cap must allow at least one message")

    def _next_delivery(self) -> int:
        delivery_dirs = storage.list_names(self.spark, self.path)
        return (
            max(
                (int(name.removeprefix("delivery=")) for name in delivery_dirs),
                default=-1,
            )
            + 1
        )

    def _cut(self, delivery: int, segment_size: int) -> None:
        """Split a committed delivery into segments unless they exist. The segments become visible atomically."""
        source_dir = f"{self.path}/delivery={delivery}"
        segments_dir = f"{self.path}/_segments/{segment_size}"
        target_dir = f"{segments_dir}/delivery={delivery}"
        staging_dir = f"{segments_dir}/_{uuid.uuid4().hex}"
        if storage.exists(self.spark, f"{source_dir}/_SUCCESS") and not storage.exists(
            self.spark, target_dir
        ):
            write_segments(
                self.spark.read.schema(MESSAGE_SCHEMA).parquet(source_dir),
                staging_dir,
                segment_size,
            )
            # The publisher and a new subscriber may race to split the same delivery.
            if not storage.exists(self.spark, target_dir):
                storage.move(self.spark, staging_dir, target_dir)

    def read(self) -> DataFrame:
        """Read all messages in the topic as a batch."""
        return (
            self.spark.read.schema(f"{MESSAGE_SCHEMA}, delivery bigint")
            .parquet(self.path)
            .drop("delivery")
        )

    def subscribe(self, checkpoint_dir: str, start_from: str = "latest") -> DataFrame:
        """Return a stream of messages. ``start_from`` applies only the first time ``checkpoint_dir`` is used.

        Checkpoints record the paths of processed files, so ``max_messages`` cannot change after the first run.
        """
        storage.make_dirs(self.spark, self.path)
        first_delivery = _resolve_start_position(
            self.spark, checkpoint_dir, start_from, self._next_delivery
        )
        rate_limit = _get_or_init_marker(
            self.spark, f"{checkpoint_dir}/capped-at", lambda: self.max_messages or 0
        )
        if rate_limit != (self.max_messages or 0):
            raise ValueError(
                f"the checkpoints in {checkpoint_dir} belong to a cap of {rate_limit or 'no'} messages"
            )
        reader = self.spark.readStream.schema(f"{MESSAGE_SCHEMA}, delivery bigint")
        source_dir = self.path
        if rate_limit:
            files_per_batch = math.ceil(rate_limit / MESSAGES_PER_TASK)
            source_dir = f"{self.path}/_segments/{rate_limit // files_per_batch}"
            storage.make_dirs(self.spark, source_dir)
            for delivery in range(first_delivery, self._next_delivery()):
                self._cut(delivery, rate_limit // files_per_batch)
            reader = self.spark.readStream.schema(
                f"{MESSAGE_SCHEMA}, delivery bigint, segment bigint"
            )
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return (
            reader.parquet(source_dir)
            .filter(F.col("delivery") >= first_delivery)
            .drop("delivery", "segment")
        )

    def deliver(self, messages: DataFrame) -> None:
        """Append messages that already have a partition, offset and broker timestamp."""
        delivery = self._next_delivery()
        messages.to(StructType.fromDDL(MESSAGE_SCHEMA)).write.parquet(
            f"{self.path}/delivery={delivery}"
        )
        for segment_size in storage.list_names(self.spark, f"{self.path}/_segments"):
            # The previous delivery still needs splitting if its publisher was killed at this point.
            for recent_delivery in (delivery - 1, delivery):
                self._cut(recent_delivery, int(segment_size))

    def publish(self, payloads: DataFrame) -> None:
        """Publish each ``payload`` round-robin across the partitions, keeping their offsets contiguous."""
        end_offsets = {}
        if self._next_delivery():
            end_offsets = dict(
                self.read()
                .groupBy("msg_partition")
                .agg(F.max("msg_offset") + 1)
                .collect()
            )
        next_offsets = F.array(
            *(
                F.lit(end_offsets.get(partition_id, 0))
                for partition_id in range(self.partitions)
            )
        )
        partition = (F.col("message_no") % self.partitions).cast("int")
        relative_offset = F.call_function(
            "div", F.col("message_no"), F.lit(self.partitions)
        )
        metadata_columns = {
            "msg_partition": partition,
            "msg_offset": next_offsets[partition] + relative_offset,
            "broker_time": F.current_timestamp(),
        }
        self.deliver(
            with_row_index(payloads.select("payload"), "message_no").withColumns(
                metadata_columns
            )
        )


Topic = KafkaTopic | FileTopic


def open_topic(
    spark: SparkSession, address: str, max_messages: int | None = DEFAULT_MAX_MESSAGES
) -> Topic:
    """The topic at ``kafka://servers/name``, or else in the folder ``address``."""
    if not address.startswith("kafka://"):
        return FileTopic(spark, address, max_messages=max_messages)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"{address!r} is not of the form kafka://servers/name")
    return KafkaTopic(spark, servers, name, max_messages)


def create_temp_topic(spark: SparkSession) -> Topic:
    """Create an empty topic on the configured Kafka brokers, or in a working directory if none are set.

    The brokers must auto-create the topic on first write and are responsible for expiring it.
    """
    servers = spark.conf.get(BROKERS_SETTING, None)
    if servers:
        return KafkaTopic(
            spark, servers, f"clicktide-{uuid.uuid4().hex}", max_messages=None
        )
    return FileTopic(spark, storage.create_work_dir(spark, "topic"))

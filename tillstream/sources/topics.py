"""Message topics backed by Kafka or by a directory of Parquet files that emulates a broker.

Both backends return records with :data:`tillstream.schemas.MESSAGES_SCHEMA`, so a job can switch between
them by changing the broker address. Kafka requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillstream.functions import clock
from tillstream.operators.skew import broadcast_if_small
from tillstream.schemas import MESSAGES_SCHEMA
from tillstream.sources.files import file_reader
from tillstream.streaming.tables import (
    AppendTable,
    BatchLog,
    ChangeLog,
    DataFrameTransform,
    Table,
)

KAFKA_SCHEME = "kafka://"

# Sentinel used by Spark's Kafka connector for a partition's earliest offset.
EARLIEST_OFFSET = -2


@dataclass(frozen=True)
class Subscription:
    """Options for reading one ``topic`` from a broker, or all topics if it is ``None``.

    ``starting_offsets`` holds a ``next_offset`` per ``partition_no``; unlisted partitions start at their
    earliest offset. Kafka needs a starting offset for every partition, so ``partitions`` (the topic's partition
    count) is required along with any offsets. Micro-batch size is limited by ``max_files`` for a directory and
    by ``max_records`` for Kafka. ``fail_on_data_loss`` fails the query if input is deleted before it is read.
    """

    topic: str | None
    starting_offsets: DataFrame | None = None
    max_files: int | None = None
    max_records: int | None = None
    fail_on_data_loss: bool = True
    partitions: int | None = None


class FolderBroker:
    """File-based broker that stores records for any number of topics in one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def subscribe(self, subscription: Subscription) -> DataFrame:
        reader = file_reader(self.spark, subscription.max_files).options(
            recursiveFileLookup=True,
            ignoreMissingFiles=not subscription.fail_on_data_loss,
        )
        messages_df = reader.schema(MESSAGES_SCHEMA).parquet(self.path)
        if subscription.topic is not None:
            messages_df = messages_df.where(F.col("topic") == subscription.topic)
        if subscription.starting_offsets is None:
            return messages_df
        return (
            messages_df.join(
                broadcast_if_small(subscription.starting_offsets),
                "partition_no",
                "left",
            )
            .where("next_offset IS NULL OR msg_offset >= next_offset")
            .select(messages_df.columns)
        )

    def outbox(
        self,
        schema: StructType,
        mode: str = "append",
        prepare: DataFrameTransform | None = None,
    ) -> Table:
        """Return a sink that publishes records, applying ``prepare`` to each micro-batch if given.

        Columns other than topic, key and value are also preserved.
        """
        if mode == "update":
            return ChangeLog(
                self.spark, self.path, ["topic", "msg_key"], schema, prepare=prepare
            )
        if prepare:
            return BatchLog(self.spark, self.path, schema, prepare=prepare)
        return AppendTable(self.spark, self.path, schema)


class KafkaBroker:
    """Kafka-backed broker. ``options`` are passed through to Spark's connector and override generated options."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def reader_options(self, subscription: Subscription) -> dict[str, str]:
        options = {
            **(
                {"subscribePattern": ".*"}
                if subscription.topic is None
                else {"subscribe": subscription.topic}
            ),
            "startingOffsets": self._starting_offsets(subscription),
            "failOnDataLoss": str(subscription.fail_on_data_loss).lower(),
            # Allow a hot partition's offset range to be split across multiple tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        if subscription.max_records:
            options["maxOffsetsPerTrigger"] = str(subscription.max_records)
        return options | self.options

    def subscribe(self, subscription: Subscription) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.reader_options(subscription)
        )
        return from_kafka_schema(reader.load())

    def outbox(
        self,
        schema: StructType,
        mode: str = "append",
        prepare: DataFrameTransform | None = None,
    ) -> Table:
        return KafkaSink(self.options, mode, prepare)

    @staticmethod
    def _starting_offsets(subscription: Subscription) -> str:
        """Build the ``startingOffsets`` option. Explicit offsets must cover every partition of the topic."""
        offsets_df = subscription.starting_offsets
        rows = (
            []
            if offsets_df is None
            else offsets_df.select("partition_no", "next_offset").collect()
        )
        if not rows:
            return "earliest"
        if not all(
            0 <= row.partition_no < (subscription.partitions or 0) for row in rows
        ):
            raise ValueError(
                "starting offsets on Kafka need the topic's number of partitions, and must lie within it"
            )
        offsets = dict.fromkeys(range(subscription.partitions), EARLIEST_OFFSET)
        offsets.update(row for row in rows if row.next_offset is not None)
        return json.dumps({subscription.topic: offsets})


class KafkaSink(Table):
    """Sink that publishes each row to the topic in its ``topic`` column, with at-least-once delivery."""

    def __init__(
        self,
        options: Mapping[str, str],
        mode: str,
        prepare: DataFrameTransform | None = None,
    ):
        self.options = options
        self.mode = mode
        self.prepare = prepare

    def writer(self, df: DataFrame, preview_rows: int = 0) -> DataStreamWriter:
        def publish_batch(batch_df: DataFrame, _batch_no: int) -> None:
            to_kafka_schema(self.prepare(batch_df)).write.format("kafka").options(
                **self.options
            ).save()

        if self.prepare:
            return df.writeStream.outputMode(self.mode).foreachBatch(publish_batch)
        return (
            to_kafka_schema(df)
            .writeStream.format("kafka")
            .outputMode(self.mode)
            .options(**self.options)
        )

    def read(self) -> DataFrame:
        raise ValueError(
            "records published to Kafka are read by subscribing to their topic"
        )


def from_kafka_schema(df: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to the message schema used by the jobs."""
    return df.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        clock.from_instant(F.col("timestamp")).alias("sent_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def to_kafka_schema(df: DataFrame) -> DataFrame:
    """Select the ``topic``, ``key`` and ``value`` columns that the Kafka connector writes."""
    return df.select(
        "topic", F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


def open_broker(spark: SparkSession, address: str) -> FolderBroker | KafkaBroker:
    """Return a Kafka broker for ``kafka://host:port[,host:port][?option=value&...]``, else a file-based broker."""
    if address.startswith(KAFKA_SCHEME):
        bootstrap_servers, _, query_string = address.removeprefix(
            KAFKA_SCHEME
        ).partition("?")
        return KafkaBroker(spark, bootstrap_servers, dict(parse_qsl(query_string)))
    return FolderBroker(spark, address)

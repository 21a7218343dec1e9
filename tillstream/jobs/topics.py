"""Jobs that publish to and consume from topics. A broker is ``kafka://host:port`` or a directory of records."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.text import before_first, strip_carriage_return
from tillstream.jobs.base import (
    BranchedJob,
    FromParquet,
    FromRawLines,
    FromTopic,
    TableJob,
    ToAppendTable,
    ToKeyedTable,
    ToSnapshotTable,
)
from tillstream.operators import messages
from tillstream.operators.aggregates import aggregate, latest_by
from tillstream.operators.csv_files import add_line_numbers
from tillstream.operators.sketches import CountMinSketch
from tillstream.operators.windows import window_agg
from tillstream.schemas import TEXT_LINES_SCHEMA
from tillstream.sources.files import line_stream
from tillstream.sources.topics import KAFKA_SCHEME, open_broker
from tillstream.storage import StoragePath
from tillstream.streaming.sinks import Sink
from tillstream.streaming.tables import (
    AppendTable,
    SnapshotTable,
    Table,
    create_empty_df,
)

_KEY_SKETCH = CountMinSketch()


@dataclass(kw_only=True)
class PublishCsvLines(FromRawLines, TableJob):
    """Publish each raw line as an unkeyed record to the broker at ``target``.

    With a file-based broker, each record also retains its source ``file_id`` and ``line_no``.
    """

    topic: str = "input"

    def stream(self) -> DataFrame:
        return (
            self._records(self.read_source()) if self.numbered else self.read_source()
        )

    def open_table(self, schema: StructType) -> Table:
        broker = open_broker(self.spark, self.target)
        if self.numbered:
            return broker.outbox(schema)
        return broker.outbox(
            self._records(create_empty_df(self.spark, schema)).schema,
            prepare=self._records,
        )

    def _records(self, lines: DataFrame) -> DataFrame:
        numbered_df = lines if self.numbered else add_line_numbers(lines)
        return messages.to_messages(
            numbered_df.select("file_id", "line_no", "raw_line"), self.topic
        )


@dataclass(kw_only=True)
class PublishKeyedLines(FromParquet, BranchedJob):
    """Publish ``key:value`` lines as keyed records, and write lines without a separator to ``rejects``.

    ``source`` contains Parquet files of lines with a ``line_id`` or, if ``plain_text`` is set, text files
    with LF or CRLF line endings.
    """

    rejects: str
    topic: str = "input"
    separator: str = ":"
    plain_text: bool = False

    source_schema = TEXT_LINES_SCHEMA

    def read_source(self) -> DataFrame:
        if not self.plain_text:
            return super().read_source()
        lines_df = line_stream(self.spark, self.source, max_files=self.max_files)
        return lines_df.withColumn("raw_line", strip_carriage_return(lines_df.raw_line))

    def branches(self) -> dict[str, tuple[DataFrame, Sink]]:
        lines_df = self.read_source()
        records_df = messages.to_messages(
            lines_df.drop("received_at"), self.topic, self.separator
        )
        rejected_df = lines_df.where(~F.col("raw_line").contains(self.separator))
        return {
            "published": (
                records_df,
                open_broker(self.spark, self.target).outbox(records_df.schema),
            ),
            "rejected": (
                rejected_df,
                AppendTable(self.spark, self.rejects, rejected_df.schema),
            ),
        }

    def result(self) -> DataFrame:
        return self.branch["published"].sink.read()

    def rejected(self) -> DataFrame:
        return self.branch["rejected"].sink.read()


@dataclass(kw_only=True)
class RelayTopic(FromTopic, TableJob):
    """Forward a topic's records, keys and values unchanged, to ``output_topic`` on the broker at ``target``."""

    output_topic: str = "output"

    def stream(self) -> DataFrame:
        return self.read_source().withColumn("topic", F.lit(self.output_topic))

    def open_table(self, schema: StructType) -> Table:
        return open_broker(self.spark, self.target).outbox(schema)


class DecodeMessages(FromTopic, ToAppendTable):
    """Decode a topic's keys and values to strings, flagging records with invalid UTF-8."""

    def stream(self) -> DataFrame:
        return messages.decode(self.read_source())


class MessageKeyCounts(FromTopic, ToKeyedTable):
    """Maintain a running count of a topic's records per raw key."""

    keys = ("msg_key",)

    def stream(self) -> DataFrame:
        return messages.count_messages_by_key(self.read_source())


@dataclass(kw_only=True)
class PublishKeyCounts(FromTopic, TableJob):
    """Count records per key, and publish updated counts to ``output_topic`` on the broker at ``target``.

    The job's result is the latest record published for each key.
    """

    output_topic: str = "output"

    def stream(self) -> DataFrame:
        encoded_count = F.col("message_count").cast("string").cast("binary")
        counts_df = messages.count_messages_by_key(self.read_source())
        return counts_df.select(
            F.lit(self.output_topic).alias("topic"),
            "msg_key",
            encoded_count.alias("msg_value"),
        )

    def open_table(self, schema: StructType) -> Table:
        return open_broker(self.spark, self.target).outbox(schema, mode="update")


@dataclass(kw_only=True)
class TextFeedThroughTopics(PublishKeyedLines):
    """Publish ``key:value`` text lines to the ``target`` broker, and their per-key counts to the ``counts`` broker.

    The producer and the counting consumer run concurrently with separate checkpoints, sharing only the topic.
    """

    counts: str
    output_topic: str = "output"
    plain_text: bool = True

    def branches(self) -> dict[str, tuple[DataFrame, Sink]]:
        if not self.target.startswith(KAFKA_SCHEME):
            StoragePath(self.spark, self.target).make_dir()
        topic_options = {"topic": self.topic, "output_topic": self.output_topic}
        count_job = PublishKeyCounts(
            self.spark, self.target, self.counts, self.checkpoint, **topic_options
        )
        return super().branches() | {"counted": (count_job.rows, count_job.table)}

    def drain(self) -> Self:
        """Run both queries until idle, because the consumer's input only arrives as the producer publishes it."""
        return self.run_until_idle()

    def result(self) -> DataFrame:
        """Return each key's latest published count and total value size, read back from the two topics."""
        sizes_df = aggregate(
            super().result(), ["msg_key"], value_bytes=F.sum(messages.value_size())
        )
        counts_df = (
            self.branch["counted"]
            .sink.read()
            .selectExpr("msg_key", "bigint(string(msg_value)) AS message_count")
        )
        return counts_df.join(sizes_df, "msg_key")


class PartitionKeyCounts(FromTopic, ToKeyedTable):
    """Track the record count and offset range per partition and key, beginning at the starting offsets."""

    keys = ("partition_no", "msg_key")

    def stream(self) -> DataFrame:
        return aggregate(
            self.read_source(),
            self.keys,
            message_count=F.count("*"),
            first_offset=F.min("msg_offset"),
            last_offset=F.max("msg_offset"),
        )


class TopicCountryTotals(FromTopic, ToSnapshotTable):
    """Maintain line count, total quantity and average price per country from unkeyed CSV invoice records."""

    def stream(self) -> DataFrame:
        return aggregate(
            messages.parse_invoice_lines(self.read_source()),
            ["country"],
            line_count=F.count("*"),
            total_quantity=F.sum("quantity"),
            avg_unit_price=F.avg("unit_price"),
        )


class JsonWordSums(FromTopic, ToKeyedTable):
    """Maintain a count and a sum per word from small JSON records, skipping malformed ones."""

    keys = ("word",)

    def stream(self) -> DataFrame:
        return aggregate(
            messages.parse_word_numbers(self.read_source()),
            self.keys,
            message_count=F.count("*"),
            number_count=F.count("number"),
            number_sum=F.sum("number"),
        )


class LatestMessagePerKey(FromTopic, ToKeyedTable):
    """Maintain the latest value per key, even when updates and deletes arrive out of order.

    A null value is a tombstone that deletes its key. Tombstones stay in the table, so that a late-arriving
    older record cannot restore the key, but are filtered out of the result.
    """

    keys = ("msg_key",)

    def stream(self) -> DataFrame:
        order_cols = ["sent_at", "partition_no", "msg_offset"]
        latest_df = latest_by(
            self.read_source().where("msg_key IS NOT NULL"),
            self.keys,
            order_cols,
            ["msg_value"],
        )
        return latest_df.select("msg_key", "msg_value", *order_cols)

    def result(self) -> DataFrame:
        return self.table.read().where("msg_value IS NOT NULL")


@dataclass(kw_only=True)
class MessageRateWindows(FromTopic, ToKeyedTable):
    """Measure message and byte volume per key in sliding windows, to show bursts and hot keys."""

    window: str = "1 hour"
    slide: str = "15 minutes"

    keys = ("window_start", "msg_key")

    def stream(self) -> DataFrame:
        metrics = {
            "message_count": F.count("*"),
            "value_bytes": F.sum(messages.value_size()),
        }
        return window_agg(
            self.read_source(),
            "sent_at",
            self.window,
            ["msg_key"],
            slide=self.slide,
            **metrics
        )

    def result(self) -> DataFrame:
        return messages.with_window_share(self.table.read())


class MessageKeySketch(FromTopic, ToSnapshotTable):
    """Maintain a fixed-size count-min sketch of a topic's keys, for estimating any key's count later."""

    def stream(self) -> DataFrame:
        return _KEY_SKETCH.counters(self.read_source(), F.col("msg_key"))


def estimate_key_counts(
    lines: DataFrame, sketch: str, separator: str = ":"
) -> DataFrame:
    """Estimate the count of each key in the given ``key:value`` lines, using only a stored count-min sketch."""
    keys_df = lines.select(
        before_first(F.col("raw_line"), separator).alias("key_text")
    ).dropna()
    counters_df = SnapshotTable(lines.sparkSession, sketch).read()
    estimates_df = _KEY_SKETCH.estimate(
        counters_df, keys_df, F.col("key_text").cast("binary")
    )
    return estimates_df.withColumnRenamed("total_count", "total_messages")

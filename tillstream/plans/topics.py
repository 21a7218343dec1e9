"""Plans that run the topic jobs against archived records instead of a live broker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.jobs import topics as jobs
from tillstream.operators import offsets
from tillstream.operators.aggregates import aggregate
from tillstream.plans.replay import Replay, drain_table, waves_by_midpoint
from tillstream.plans.shared_sql import (
    json_object_sql,
    parse_csv_sql,
    sliding_windows_sql,
)
from tillstream.schemas import INVOICE_LAYOUT
from tillstream.sources.archive import read_table

_INPUT_MESSAGES_SQL = "(SELECT * FROM topic_messages WHERE topic = 'input')"
_LATEST_COMMITS_SQL = """(
    SELECT * FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_name, topic, partition_no ORDER BY committed_at DESC, commit_id DESC) = 1)"""


def csv_lines_to_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish one unkeyed record per CSV line and return the records."""
    return drain_table(
        spark, sf_dir, "invoice_csv", jobs.PublishCsvLines, numbered=True
    )


CSV_LINES_TO_TOPIC_SQL = """
SELECT file_id, line_no, 'input' AS topic, NULL::BLOB AS msg_key, encode(raw_line) AS msg_value FROM invoice_csv
"""


def keyed_lines_to_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish a keyed record for each line that contains a colon and return the records."""
    replay = Replay(spark, sf_dir, "keyed_lines")
    return replay.drain(
        jobs.PublishKeyedLines, rejects=replay.folder("rejects")
    ).result()


KEYED_LINES_TO_TOPIC_SQL = """
SELECT line_id, 'input' AS topic, encode(split_part(raw_line, ':', 1)) AS msg_key,
       encode(substr(raw_line, strpos(raw_line, ':') + 1)) AS msg_value
FROM keyed_lines WHERE contains(raw_line, ':')
"""


def live_broker_relay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Relay topic ``input`` to ``output`` and return the records with their source partitions and offsets.

    The relay starts at each partition's earliest offset, is rate limited, and fails on data loss. Here both
    brokers are directories. Given ``kafka://`` addresses, the same job relays between live brokers.
    """
    replay = Replay(spark, sf_dir, "topic_messages")
    earliest_offsets = aggregate(
        replay.rows.where("topic = 'input'"),
        ["partition_no"],
        next_offset=F.min("msg_offset"),
    )
    options = {
        "starting_offsets": earliest_offsets,
        "max_records": 1_000_000,
        "fail_on_data_loss": True,
    }
    return replay.drain(jobs.RelayTopic, min_batches=2, **options).result()


LIVE_BROKER_RELAY_SQL = f"SELECT 'output' AS topic, partition_no, msg_offset, sent_at, msg_key, msg_value FROM {_INPUT_MESSAGES_SQL}"


def decode_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode each record's key and value, flagging records where either is not valid UTF-8."""
    return drain_table(spark, sf_dir, "topic_messages", jobs.DecodeMessages)


DECODE_MESSAGES_SQL = f"""
SELECT partition_no, msg_offset, try(decode(msg_key)) AS key_text, try(decode(msg_value)) AS value_text,
       (msg_key IS NOT NULL AND key_text IS NULL) OR (msg_value IS NOT NULL AND value_text IS NULL) AS undecodable
FROM {_INPUT_MESSAGES_SQL}
"""


def message_key_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count records per raw key. Null keys form one group."""
    return drain_table(spark, sf_dir, "topic_messages", jobs.MessageKeyCounts)


MESSAGE_KEY_COUNTS_SQL = (
    f"SELECT msg_key, count(*) AS message_count FROM {_INPUT_MESSAGES_SQL} GROUP BY ALL"
)


def key_counts_to_output_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest count published for each key on topic ``output``."""
    replay = Replay(spark, sf_dir, "topic_messages")
    return replay.feed_halves(
        jobs.PublishKeyCounts, "sent_at", ["topic", "msg_key"]
    ).result()


KEY_COUNTS_TO_OUTPUT_TOPIC_SQL = f"""
SELECT 'output' AS topic, msg_key, encode(message_count::VARCHAR) AS msg_value FROM ({MESSAGE_KEY_COUNTS_SQL})
"""


def text_feed_through_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream keyed lines from text files through both topics and return message and byte counts per key."""
    replay = Replay(spark, sf_dir, "keyed_lines")
    output_dirs = {name: replay.folder(name) for name in ("rejects", "counts")}
    return replay.feed(
        jobs.TextFeedThroughTopics,
        replay.text_inbox(waves_by_midpoint("received_at")),
        **output_dirs,
    ).result()


TEXT_FEED_THROUGH_TOPICS_SQL = r"""
SELECT encode(split_part(line, ':', 1)) AS msg_key, count(*) AS message_count,
       sum(strlen(substr(line, strpos(line, ':') + 1)))::BIGINT AS value_bytes
FROM (SELECT unnest(regexp_split_to_array(raw_line || chr(10), '\r?\n')) AS line FROM keyed_lines)
WHERE contains(line, ':') GROUP BY ALL
"""


def topic_resume_from_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count records per partition and key, resuming from the offsets committed by group ``key_counter``."""
    committed_offsets = offsets.group_positions(
        read_table(spark, sf_dir, "offset_commits"), "key_counter", "input"
    )
    return drain_table(
        spark,
        sf_dir,
        "topic_messages",
        jobs.PartitionKeyCounts,
        starting_offsets=committed_offsets,
    )


TOPIC_RESUME_FROM_OFFSETS_SQL = f"""
SELECT partition_no, msg_key, count(*) AS message_count, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset
FROM {_INPUT_MESSAGES_SQL} LEFT JOIN (SELECT * FROM {_LATEST_COMMITS_SQL} WHERE group_name = 'key_counter') USING (topic, partition_no)
WHERE next_offset IS NULL OR msg_offset >= next_offset GROUP BY ALL
"""


def topic_offset_gaps(
    spark: SparkSession, sf_dir: str, fail_on_gaps: bool = False
) -> DataFrame:
    """Return the missing offset ranges within each partition."""
    return offsets.offset_gaps(
        read_table(spark, sf_dir, "topic_messages"), fail_on_gaps
    )


TOPIC_OFFSET_GAPS_SQL = """
SELECT topic, partition_no, lag(msg_offset) OVER w + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - first_missing AS missing_count, lag(sent_at) OVER w AS sent_before, sent_at AS sent_after
FROM topic_messages WINDOW w AS (PARTITION BY topic, partition_no ORDER BY msg_offset) QUALIFY missing_count > 0
"""


def consumer_group_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each consumer group's lag on every partition where it has a committed offset."""
    records = read_table(spark, sf_dir, "topic_messages")
    return offsets.consumer_lag(records, read_table(spark, sf_dir, "offset_commits"))


CONSUMER_GROUP_LAG_SQL = f"""
SELECT group_name, p.topic, p.partition_no, next_offset, count(msg_offset) AS unread_messages,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS unread_bytes, min(sent_at) AS oldest_unread
FROM {_LATEST_COMMITS_SQL} p LEFT JOIN topic_messages m
  ON m.topic = p.topic AND m.partition_no = p.partition_no AND msg_offset >= next_offset
GROUP BY ALL
"""


def topic_invoice_country_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse unkeyed records as invoice lines and return the count, total quantity and mean price per country."""
    return drain_table(spark, sf_dir, "topic_messages", jobs.TopicCountryTotals)


_UNKEYED_LINES_SQL = f"(SELECT try(decode(msg_value)) AS raw_line FROM {_INPUT_MESSAGES_SQL} WHERE msg_key IS NULL)"
TOPIC_INVOICE_COUNTRY_TOTALS_SQL = f"""
SELECT country, count(*) AS line_count, sum(quantity)::BIGINT AS total_quantity, avg(unit_price) AS avg_unit_price
FROM {parse_csv_sql(_UNKEYED_LINES_SQL, INVOICE_LAYOUT)} WHERE quantity IS NOT NULL GROUP BY ALL
"""


def topic_json_word_sums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate JSON records by word: the record count, and the count and sum of numeric values."""
    return drain_table(spark, sf_dir, "topic_messages", jobs.JsonWordSums)


TOPIC_JSON_WORD_SUMS_SQL = f"""
SELECT word, count(*) AS message_count, count(number) AS number_count, sum(number)::BIGINT AS number_sum
FROM (SELECT j ->> 'word' AS word,
             CASE WHEN regexp_full_match(j ->> 'value', '-?[0-9]{{1,9}}') THEN (j ->> 'value')::BIGINT END AS number
      FROM (SELECT {json_object_sql("try(decode(msg_value))")} AS j FROM {_INPUT_MESSAGES_SQL})
      WHERE json_type(j, '$.word') = 'VARCHAR')
GROUP BY ALL
"""


def latest_message_per_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest message for each key, excluding keys deleted by a tombstone."""
    return drain_table(spark, sf_dir, "topic_messages", jobs.LatestMessagePerKey)


LATEST_MESSAGE_PER_KEY_SQL = f"""
SELECT msg_key, msg_value, sent_at, partition_no, msg_offset FROM {_INPUT_MESSAGES_SQL} WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY sent_at DESC, partition_no DESC, msg_offset DESC) = 1
    AND msg_value IS NOT NULL
"""


def message_rate_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each key's message count, bytes and share of messages in one-hour windows sliding by 15 minutes."""
    return drain_table(spark, sf_dir, "topic_messages", jobs.MessageRateWindows)


MESSAGE_RATE_WINDOWS_SQL = f"""
SELECT window_start, window_end, msg_key, count(*) AS message_count,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS window_share
FROM {sliding_windows_sql(_INPUT_MESSAGES_SQL, "sent_at", 15, 4)} GROUP BY window_start, window_end, msg_key
"""


def approx_message_key_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate an upper bound on the topic's message count for each key in the lines pending publication."""
    job = Replay(spark, sf_dir, "topic_messages").drain(jobs.MessageKeySketch)
    return jobs.estimate_key_counts(
        read_table(spark, sf_dir, "keyed_lines"), job.target
    )

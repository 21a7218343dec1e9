"""Plans that run the word jobs against the archived text feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.jobs import words as jobs
from tillstream.operators.words import tokenize
from tillstream.plans.replay import Replay, drain_table, waves_by_midpoint
from tillstream.session import session_settings
from tillstream.sources.archive import read_table
from tillstream.streaming.inbox import REPLAY_BATCH_COLUMN
from tillstream.streaming.runner import CHECKPOINT_ROOT_SETTING

_TOKENS_SQL = "CASE WHEN regexp_full_match(raw_line, ' +') THEN [] ELSE string_split(rtrim(raw_line, ' '), ' ') END"


def tokenize_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per token of each text line, with the token's position."""
    return tokenize(
        read_table(spark, sf_dir, "text_lines").select("line_id", "raw_line")
    )


TOKENIZE_LINES_SQL = f"""
SELECT line_id, unnest(range(len(tokens)))::INT AS token_no, unnest(tokens) AS token
FROM (SELECT line_id, {_TOKENS_SQL} AS tokens FROM text_lines)
"""


def word_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the text lines as files and count the occurrences of each token."""
    replay = Replay(spark, sf_dir, "text_lines")
    return replay.feed(
        jobs.WordCounts, replay.text_inbox(waves_by_midpoint("received_at"))
    ).result()


WORD_COUNTS_SQL = (
    f"SELECT token, count(*) AS token_count FROM ({TOKENIZE_LINES_SQL}) GROUP BY ALL"
)


def document_word_counts_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each token in the documents, stopping the job midway and restarting it from its checkpoint.

    No checkpoint location is passed. The job derives it from its name and the session's checkpoint root.
    """
    replay = Replay(spark, sf_dir, "documents")
    with replay.inbox(
        (F.xxhash64("doc_id") >= 0).cast("int").alias(REPLAY_BATCH_COLUMN), ["text"]
    ) as replay_source:
        for wave in (0, 1):
            replay_source.land(wave)
            with session_settings(
                spark, {CHECKPOINT_ROOT_SETTING: replay.folder("checkpoints")}
            ):
                job = replay.job(
                    jobs.DocumentWordCounts, replay_source.path, checkpoint=None
                )
            job.drain()
    return job.result()


DOCUMENT_WORD_COUNTS_RESTART_SQL = f"""
SELECT token, count(*) AS token_count
FROM (SELECT unnest({_TOKENS_SQL}) AS token FROM (SELECT unnest(string_split(text, chr(10))) AS raw_line FROM documents))
GROUP BY ALL
"""


def trending_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each day's top ten words by day-over-day increase in count."""
    return drain_table(spark, sf_dir, "text_lines", jobs.TrendingWords)


TRENDING_WORDS_SQL = """
WITH daily AS (
    SELECT received_at::DATE AS event_date, token, count(*) AS token_count
    FROM (SELECT received_at, unnest(string_split(raw_line, ' ')) AS token FROM text_lines)
    WHERE token <> '' GROUP BY ALL),
compared AS (
    SELECT today.*, coalesce(earlier.token_count, 0) AS previous_count
    FROM daily today LEFT JOIN daily earlier
      ON earlier.token = today.token AND earlier.event_date = today.event_date - 1)
SELECT event_date,
       row_number() OVER (PARTITION BY event_date ORDER BY token_count - previous_count DESC, token)::INT AS rank_no,
       token, token_count, previous_count
FROM compared WHERE token_count > previous_count QUALIFY rank_no <= 10
"""


def heavy_hitter_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words that make up at least 0.5% of the text feed, using a fixed-size sketch."""
    replay = Replay(spark, sf_dir, "text_lines")
    return replay.feed_halves(
        jobs.HeavyHitterWords, "received_at", ["raw_line"]
    ).result()

"""Tokenization and word counts. Tokens are compared exactly: case, punctuation and Unicode form matter."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.text import tokens, words
from tillstream.operators.aggregates import count_by, top_per_group


def split_lines(texts: DataFrame, column: str = "text") -> DataFrame:
    """Split text on line feeds into one row per ``raw_line``, preserving a trailing empty line."""
    return texts.select(F.explode(F.split(column, "\n")).alias("raw_line"))


def tokenize(lines: DataFrame, column: str = "raw_line") -> DataFrame:
    """Explode the text column into one row per ``token``, with its zero-based position in ``token_no``."""
    other_cols = [name for name in lines.columns if name != column]
    return lines.select(
        *other_cols, F.posexplode(tokens(F.col(column))).alias("token_no", "token")
    )


def word_count(lines: DataFrame, column: str = "raw_line") -> DataFrame:
    """Count occurrences of each token, including the empty token."""
    return count_by(tokenize(lines, column), ["token"], "token_count")


def daily_word_counts(lines: DataFrame) -> DataFrame:
    """Count occurrences of each non-empty token per ``received_at`` date."""
    occurrences = lines.select(
        F.col("received_at").cast("date").alias("event_date"),
        F.explode(words(F.col("raw_line"))).alias("token"),
    )
    return count_by(occurrences, ["event_date", "token"], "token_count")


def top_trending_tokens(daily_counts: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` tokens per day with the largest count increase over the previous calendar day."""
    previous_day = (
        Window.partitionBy("token")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-1, -1)
    )
    with_previous = daily_counts.withColumn(
        "previous_count", F.zeroifnull(F.max("token_count").over(previous_day))
    )
    increase = F.col("token_count") - F.col("previous_count")
    ranked = top_per_group(
        with_previous.where(increase > 0),
        ["event_date"],
        [increase.desc(), "token"],
        top_n,
    )
    return ranked.select(
        "event_date", "rank_no", "token", "token_count", "previous_count"
    )

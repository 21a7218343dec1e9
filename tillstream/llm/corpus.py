"""Helpers for building document keys and joining per-document results back to the corpus."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.skew import MAX_BROADCAST_ROWS, broadcast_if_small
from tillstream.storage import checkpoint_dataframe

KEY_TYPE = "struct<doc_id: bigint, version: bigint>"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )


def document_key() -> Column:
    """Build a join key that sorts by ``doc_id`` and distinguishes texts with null or duplicate ids."""
    version = F.xxhash64(F.col("text").cast("string"))
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), version.alias("version")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_by_keys(
    df: DataFrame, key: Column, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose key is in the single-column DataFrame ``keys``, or exclude them with ``left_anti``.

    The keys are counted and, if few enough, broadcast to avoid shuffling the texts.
    """
    key_col = unique_column_name(df, "wanted")
    return df.join(
        broadcast_if_small(checkpoint_dataframe(keys.toDF(key_col).distinct())),
        key == F.col(key_col),
        how,
    )


def with_collected_list(
    df: DataFrame,
    key: Column,
    items: DataFrame,
    name: str,
    how: str = "left",
    summary: Callable[[Column], Column] = F.sort_array,
) -> DataFrame:
    """Collect the distinct ``item`` values per ``key`` in ``items``, apply ``summary``, and join as column ``name``.

    Items must be narrow, and each key's items must fit in one row (e.g. the spans of one text). They are
    broadcast if their total count is small. Unmatched rows get null, or are filtered out before the
    shuffle in an ``inner`` join.
    """
    key_col = unique_column_name(df, "owner")
    collected = checkpoint_dataframe(
        items.groupBy("key").agg(summary(F.collect_set("item"))).toDF(key_col, name)
    )
    if (
        collected.agg(F.zeroifnull(F.sum(F.size(name)))).first()[0]
        <= MAX_BROADCAST_ROWS
    ):
        collected = F.broadcast(collected)
    elif how == "inner":
        df = filter_by_keys(df, key, collected.select(key_col))
    return df.join(collected, key == F.col(key_col), how).drop(key_col)

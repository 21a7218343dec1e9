"""Persistent key-value store for strings, shared by any number of streaming writers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from tillstream.storage import StoragePath
from tillstream.streaming.tables import BatchLog, Table, create_empty_df

ENTRY_SCHEMA = (
    StructType()
    .add("store_key", StringType())
    .add("delivery_no", IntegerType())
    .add("stored_value", StringType())
)


def to_entries(
    df: DataFrame, key: Column, value: Column, order_col: str = "delivery_no"
) -> DataFrame:
    """Convert each row to a key-value entry. ``order_col`` determines the order of values within a key."""
    return df.select(
        key.cast("string"), F.col(order_col).cast("int"), value.cast("string")
    ).toDF(*ENTRY_SCHEMA.names)


class _WriterSegment(BatchLog):
    def write(self, df: DataFrame, batch_no: int) -> None:
        super().write(df.sortWithinPartitions("store_key"), batch_no)


class KeyedStore:
    """Key-value store in which each writer appends to its own segment, so writers cannot overwrite each other.

    Values are written one per row without a shuffle, so hot keys do not cause write skew. Each file is
    sorted by key, which lets lookups skip irrelevant pages using Parquet statistics.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def section(self, writer_name: str) -> Table:
        """Return the sink for one writer's segment. It accepts the output of :func:`to_entries`."""
        return _WriterSegment(self.spark, f"{self.path}/{writer_name}", ENTRY_SCHEMA)

    def entries(self) -> DataFrame:
        """Return the committed entries from all writers."""
        segment_dirs = StoragePath(self.spark, f"{self.path}/*").matches()
        segment_dfs = [
            self.section(segment_dir.rpartition("/")[2]).read()
            for segment_dir in segment_dirs
        ]
        return (
            reduce(DataFrame.unionByName, segment_dfs)
            if segment_dfs
            else create_empty_df(self.spark, ENTRY_SCHEMA)
        )

    def lookup(self, keys: Sequence[str]) -> DataFrame:
        """Return one row per value for the given keys. Unknown keys produce no rows."""
        return (
            self.entries()
            .where(F.col("store_key").isin(list(keys)))
            .select("store_key", "stored_value")
        )

    def all_values(self) -> DataFrame:
        """Return each key with an array of its values, ordered by delivery number and then by value.

        Duplicate entries are pre-aggregated into counts to reduce shuffle volume. Each array must still
        fit in one row; use :meth:`lookup` or :meth:`entries` for keys with too many values.
        """
        counts_df = (
            self.entries().groupBy(ENTRY_SCHEMA.names).agg(F.count("*").alias("copies"))
        )
        per_key_df = counts_df.groupBy("store_key").agg(
            F.sum("copies").alias("value_count"),
            F.sort_array(
                F.collect_list(F.struct("delivery_no", "stored_value", "copies"))
            ).alias("runs"),
        )
        expanded_runs = F.transform(
            "runs", lambda run: F.array_repeat(run.stored_value, run.copies.cast("int"))
        )
        return per_key_df.select(
            "store_key", "value_count", F.flatten(expanded_runs).alias("stored_values")
        )

"""Read-only access to a streaming query's checkpointed state, without requiring its input data."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.storage import StoragePath


def committed_batches(spark: SparkSession, checkpoint: str) -> list[int]:
    """Return the committed batch numbers with retained state, ascending. Spark retains the last 100 by default."""
    commit_paths = StoragePath(spark, f"{checkpoint}/commits/[0-9]*").matches()
    return sorted(int(path.rpartition("/")[2]) for path in commit_paths)


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """Return the latest committed batch number, or ``None`` if no batch has been committed."""
    return max(committed_batches(spark, checkpoint), default=None)


def read_state_metadata(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return one row of metadata per stateful operator in the checkpoint."""
    metadata_df = spark.read.format("state-metadata").load(checkpoint)
    return metadata_df.select(
        F.col("operatorId").alias("operator_id"),
        F.col("operatorName").alias("operator_name"),
        F.col("numPartitions").alias("state_partitions"),
    ).distinct()


def _read_state_store(
    spark: SparkSession, checkpoint: str, batch_no: int | None, operator_id: int
) -> DataFrame:
    """Read the state store at a pinned version, so that a query restart cannot change a lazily evaluated result."""
    version = last_committed_batch(spark, checkpoint) if batch_no is None else batch_no
    if version is None:
        raise FileNotFoundError(f"no micro-batch has been committed to {checkpoint}")
    return spark.read.format("statestore").load(
        checkpoint, batchId=version, operatorId=operator_id
    )


def read_state(
    spark: SparkSession,
    checkpoint: str,
    batch_no: int | None = None,
    operator_id: int = 0,
) -> DataFrame:
    """Read an operator's state in parallel, as of ``batch_no`` (by default the latest committed micro-batch).

    The grouping columns come first, followed by Spark's aggregation buffers: ``count`` for a count,
    ``sum`` for a sum, and both for an average.
    """
    return _read_state_store(spark, checkpoint, batch_no, operator_id).select(
        "key.*", "value.*"
    )


def state_sizes(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return :func:`read_state_metadata` with the latest batch number and each operator's state row count."""
    batch_no = last_committed_batch(spark, checkpoint)
    size_dfs = [
        _read_state_store(spark, checkpoint, batch_no, operator.operator_id).select(
            F.lit(operator.operator_id).alias("operator_id"),
            F.lit(operator.operator_name).alias("operator_name"),
            F.lit(operator.state_partitions).alias("state_partitions"),
            F.lit(batch_no).cast("bigint").alias("last_batch_no"),
            F.count("*").alias("state_rows"),
        )
        for operator in read_state_metadata(spark, checkpoint).collect()
    ]
    if not size_dfs:
        raise ValueError(f"{checkpoint} holds no stateful operator")
    return reduce(DataFrame.unionByName, size_dfs)


def state_balance(
    spark: SparkSession, checkpoint: str, operator_id: int = 0
) -> DataFrame:
    """Count the state rows in each non-empty partition, to help detect when a query needs more partitions."""
    state_df = _read_state_store(spark, checkpoint, None, operator_id)
    return state_df.groupBy(F.col("partition_id").alias("partition_no")).agg(
        F.count("*").alias("state_rows")
    )


def state_changes(
    spark: SparkSession, checkpoint: str, keys: Sequence[str], buffer: str = "sum"
) -> DataFrame:
    """Return the groups whose aggregation ``buffer`` differs between the two latest state versions.

    ``change_kind`` is ``added``, ``changed`` or ``removed``; ``before`` and ``after`` hold the buffer values.
    """
    batch_no = last_committed_batch(spark, checkpoint)
    versions_df = read_state(spark, checkpoint, batch_no).withColumn(
        "is_new", F.lit(True)
    )
    if batch_no > 0:
        previous_df = read_state(spark, checkpoint, batch_no - 1)
        versions_df = versions_df.unionByName(
            previous_df.withColumn("is_new", F.lit(False))
        )
    is_new = F.col("is_new")
    diff_df = versions_df.groupBy(*keys).agg(
        F.when(F.every(is_new), "added")
        .when(F.some(is_new), "changed")
        .otherwise("removed")
        .alias("change_kind"),
        F.max(F.when(~is_new, F.col(buffer))).alias("before"),
        F.max(F.when(is_new, F.col(buffer))).alias("after"),
    )
    return diff_df.where("change_kind != 'changed' OR before IS DISTINCT FROM after")

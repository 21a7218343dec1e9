"""Read archived feeds from a directory with one Parquet table per feed."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.schemas import ARCHIVE_SCHEMAS


def table_path(archive_dir: str, table: str) -> str:
    return f"{str(archive_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, archive_dir: str, table: str) -> DataFrame:
    """Read an archived feed with its declared schema."""
    return spark.read.schema(ARCHIVE_SCHEMAS[table]).parquet(
        table_path(archive_dir, table)
    )

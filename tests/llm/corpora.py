"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names the operators use internally. Tests add them to the input to check for name collisions.
CONFLICTING_COLUMNS = "key item runs _runs spans owner wanted row digest count component tile lines data start end".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t \r\n",
    "a",
    "\x00",
    "ÉCOLE École",
    "😀 𝔘 ▁ 語",
    "x" * 30_000,
    "ab " * 3000,
]


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = random_text(rng, 1)
    return " ".join(tokens)


def create_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from ``rows`` with at most three partitions."""
    empty_df = spark.createDataFrame([], schema)
    arrow_schema = empty_df.limit(0).toArrow().schema
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, empty_df.schema).coalesce(3)


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"IF(hash(doc_id) % 2 = 0, 'mine', NULL) AS `{name}`"
            for name in CONFLICTING_COLUMNS
        ),
    )


def read_sample_column(
    archive_dir: str, table_name: str, key_col: str, value_col: str
) -> dict:
    table = pq.read_table(f"{archive_dir}/{table_name}.parquet")
    return dict(zip(table[key_col].to_pylist(), table[value_col].to_pylist()))


def read_sample_texts(archive_dir: str) -> dict[int, str]:
    return read_sample_column(archive_dir, "documents", "doc_id", "text")


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

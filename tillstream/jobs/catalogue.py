"""Master data jobs: enrich order lines and derive product price history from sales."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.jobs.base import FromParquet, TableJob
from tillstream.operators import catalogue
from tillstream.schemas import ORDER_LINES_SCHEMA
from tillstream.streaming.tables import BatchLog, KeyedTable, Table, create_empty_df


@dataclass(kw_only=True)
class EnrichOrderLines(FromParquet, TableJob):
    """Enrich order lines with order, customer, country and product data to produce invoice lines."""

    orders: DataFrame
    customers: DataFrame
    nations: DataFrame
    parts: DataFrame

    source_schema = ORDER_LINES_SCHEMA

    def __post_init__(self) -> None:
        super().__post_init__()
        # The query is stateless, so this only sizes the joins. Too few partitions spill; Spark coalesces any excess.
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.state_partitions = max(self.state_partitions or 0, shuffle_partitions)

    def stream(self) -> DataFrame:
        return self.read_source()

    def open_table(self, schema: StructType) -> Table:
        master_data = catalogue.MasterData(
            self.orders, self.customers, self.nations, self.parts
        )
        return BatchLog(
            self.spark,
            self.target,
            prepare=partial(catalogue.enrich_order_lines, master=master_data),
        )


class _PriceHistorySink(KeyedTable):
    """Stores a product's price versions in one row, so an upsert also removes versions invalidated by late data."""

    def __init__(self, spark: SparkSession, path: str, ledger: str, points: StructType):
        super().__init__(
            spark,
            path,
            ["stock_code"],
            catalogue.build_price_histories(create_empty_df(spark, points)).schema,
        )
        self.points = KeyedTable(
            spark, ledger, catalogue.PRICE_POINT_KEYS, points, ordered=True
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.points.write(df, batch_id)
        changed_keys = self.points.written(batch_id).select("stock_code")
        super().write(
            catalogue.build_price_histories(self.points.read(keys=changed_keys)),
            batch_id,
        )

    def superseded(self) -> list[str]:
        return super().superseded() + self.points.superseded()


class ProductPriceHistory(FromParquet, TableJob):
    """Maintain each product's price history with validity dates (SCD Type 2), rebuilding it when new lines arrive."""

    def stream(self) -> DataFrame:
        return catalogue.price_points(self.read_source())

    def open_table(self, schema: StructType) -> Table:
        return _PriceHistorySink(
            self.spark, self.target, f"{self.checkpoint}/price_points", schema
        )

    def result(self) -> DataFrame:
        return self.table.read().select("stock_code", F.inline("versions"))

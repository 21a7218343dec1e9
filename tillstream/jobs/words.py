"""Word counts over text feeds."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions import text
from tillstream.jobs.base import FromParquet, TableJob, ToKeyedTable
from tillstream.operators import words
from tillstream.operators.sketches import FrequentTokens
from tillstream.schemas import DOCUMENTS_SCHEMA, TEXT_LINES_SCHEMA
from tillstream.sources.files import line_stream
from tillstream.streaming.tables import SnapshotTable, Table


class WordCounts(ToKeyedTable):
    """Maintain running, case-sensitive token counts over a directory of incoming text files."""

    keys = ("token",)

    def stream(self) -> DataFrame:
        return words.word_count(
            line_stream(self.spark, self.source, max_files=self.max_files)
        )


class DocumentWordCounts(FromParquet, ToKeyedTable):
    """Maintain running token counts over a stream of multi-line documents."""

    source_schema = DOCUMENTS_SCHEMA
    keys = ("token",)

    def stream(self) -> DataFrame:
        return words.word_count(words.split_lines(self.read_source()))


@dataclass(kw_only=True)
class TrendingWords(FromParquet, ToKeyedTable):
    """Maintain daily word counts, and report the words with the largest increase each day."""

    top: int = 10

    source_schema = TEXT_LINES_SCHEMA
    keys = ("event_date", "token")

    def stream(self) -> DataFrame:
        return words.daily_word_counts(self.read_source())

    def result(self) -> DataFrame:
        return words.top_trending_tokens(self.table.read(), self.top)


class _HeavyHitterSink(SnapshotTable):
    """Sink that merges each micro-batch of tokens into the previous batch's sketch snapshot."""

    mode = "append"

    def __init__(self, spark: SparkSession, path: str, sketch: FrequentTokens):
        super().__init__(spark, path, StructType.fromDDL(sketch.SCHEMA))
        self.sketch = sketch

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write(self.sketch.add(self.read(before=batch_id), batch_df), batch_id)


@dataclass(kw_only=True)
class HeavyHitterWords(FromParquet, TableJob):
    """Find the words that make up at least ``share`` of an unbounded stream, using ``capacity`` counters."""

    share: float = 0.005
    capacity: int = 2000

    source_schema = TEXT_LINES_SCHEMA

    def stream(self) -> DataFrame:
        return self.read_source().select(
            F.explode(text.words(F.col("raw_line"))).alias("token")
        )

    def open_table(self, schema: StructType) -> Table:
        return _HeavyHitterSink(self.spark, self.target, FrequentTokens(self.capacity))

    def result(self) -> DataFrame:
        return FrequentTokens(self.capacity).heavy_hitters(
            self.table.read(), self.share
        )

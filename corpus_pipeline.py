"""Pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES_DIR OUTPUT_DIR

``TABLES_DIR`` contains ``documents.parquet`` and ``labels.parquet``. Each stage reads the full output of the
previous stage and is written to Parquet before the next one starts. All stages except the last preserve their
input columns, regardless of name. Every stage handles texts of any length without truncation and returns an
empty table for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.line_chunks import remove_repeated_chunks
from tillstream.llm.near_duplicates import drop_near_duplicates
from tillstream.llm.packing import tokenize_and_split, pack
from tillstream.llm.pii.detector import Detector, redact
from tillstream.llm.pii.examples import generate_synthetic_examples
from tillstream.llm.queries import fit_toxicity, read_corpus_table
from tillstream.llm.toxicity import drop_toxic
from tillstream.session import build_session
from tillstream.storage import save_table, create_scratch_dir


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, since the text may have changed."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Rows are classified on their text only. Null and empty texts are treated like any other non-abusive text.
    """
    return drop_toxic(docs, fit_toxicity(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line chunks that occur earlier in the corpus, and drop documents that become empty.

    Ties are broken by the smaller id. Null and empty texts are kept, and copies of the same row are not
    deduplicated against each other.
    """
    return _recompute_n_chars(remove_repeated_chunks(docs, drop_emptied=True))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard similarity of at least 80% on five-word shingles).

    The smallest id is kept, exactly once even if its row is duplicated. All rows with a null id or no words are kept.
    """
    return drop_near_duplicates(docs)


def pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with entity type placeholders. No rows are dropped, and null texts remain null."""
    return _recompute_n_chars(
        redact(docs, Detector.fit(generate_synthetic_examples(spark)))
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 2,048-token sequence.

    All rows are packed, including duplicates and null ids. A null or empty text becomes a single end-of-text token.
    """
    return pack(tokenize_and_split(docs).withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("pii", pii),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing a new table per stage to ``output_dir`` or scratch."""
    docs = read_corpus_table(spark, sf_dir)
    base_dir = output_dir or create_scratch_dir(spark)
    for name, transform in STAGES:
        docs = save_table(transform(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables_dir, arguments.output_dir)

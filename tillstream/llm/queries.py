"""Queries that run each operator on a full table with production settings, given a session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.line_chunks import remove_repeated_chunks
from tillstream.llm.minhash import MinHash
from tillstream.llm.near_duplicates import find_near_duplicate_groups
from tillstream.llm.neighbours import VectorIndex
from tillstream.llm.packing import tokenize_and_split, pack
from tillstream.llm.pii.detector import Detector
from tillstream.llm.pii.examples import generate_synthetic_examples
from tillstream.llm.repeats import remove_repeats
from tillstream.llm.sentence_pieces import SentencePieceCodec
from tillstream.llm.site_templates import extract_articles
from tillstream.llm.toxicity import ToxicityModel, ToxicityTrainer
from tillstream.sources.archive import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with at least 85% similarity over five-word shingles."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, sf_dir), MinHash(percent=85)
    )


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return ToxicityTrainer().fit(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )


def toxicity_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's expected toxicity severity with a model trained on the labelled documents."""
    assessment = fit_toxicity(spark, sf_dir).assess(F.col("text")).alias("assessment")
    return (
        read_corpus_table(spark, sf_dir)
        .select("doc_id", assessment)
        .select("doc_id", "assessment.*")
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product, excluding self, for each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    return VectorIndex(embeddings).search(embeddings.where("vec_id % 20 = 0"), k=20)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of those identified by format alone."""

    def serialize_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("found", lambda span: span.certain)
    detected_spans = (
        Detector.fit(generate_synthetic_examples(spark))
        .spans(F.col("text"))
        .alias("found")
    )
    counts = map(count_kind, ("email", "ip", "card", "phone"))
    summary_cols = F.sha2(serialize_spans(certain_spans), 256).alias(
        "base_sha256"
    ), serialize_spans("found").alias("spans")
    return (
        read_corpus_table(spark, sf_dir)
        .select("doc_id", detected_spans)
        .select("doc_id", *counts, *summary_cols)
    )


def sentence_piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to the original text."""
    codec = SentencePieceCodec()
    encoded = read_corpus_table(spark, sf_dir).select(
        "doc_id", "text", codec.encode(F.col("text")).alias("ids")
    )
    round_trips = codec.decode(encoded.ids) == F.coalesce("text", F.lit(""))
    return encoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        round_trips.alias("restored"),
    )


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_articles(read_corpus_table(spark, sf_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return articles.select("page_id", "url", "text", n_chars, "n_template_subtrees")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove line chunks seen earlier in the corpus, returning each document's remaining text and removal counts."""
    docs = read_corpus_table(spark, sf_dir).select(
        "doc_id", "text", F.octet_length("text").alias("n_bytes")
    )
    return remove_repeated_chunks(docs, spans_as="spans").select(
        "doc_id",
        "text",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.zeroifnull(F.col("n_bytes") - F.octet_length("text"))
        .cast("bigint")
        .alias("n_removed"),
    )


def deduplicated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings, returning each document's removal counts and a digest of the remainder."""
    return remove_repeats(read_corpus_table(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning their positions with a checksum in place of token ids."""
    return pack(
        tokenize_and_split(read_corpus_table(spark, sf_dir))
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )

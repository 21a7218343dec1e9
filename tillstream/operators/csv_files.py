"""Validation of numbered CSV lines: rows of ``file_id``, ``line_no``, ``arrived_at`` and ``raw_line``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.csv_fields import (
    get_field,
    is_blank,
    split_line,
    cast_field,
    cast_fields,
)
from tillstream.functions.text import strip_carriage_return
from tillstream.operators.aggregates import aggregate
from tillstream.operators.rows import with_column_evaluated_once, with_csv_fields
from tillstream.operators.skew import join_lookup, with_preceding_aggregates
from tillstream.schemas import INVOICE_LAYOUT, CsvLayout
from tillstream.storage import checkpoint_dataframe

_LINES_PER_BLOCK = 1_000_000


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Number the lines of each file, even when its splits are read by different tasks.

    ``lines`` must come directly from a scan and include file and split metadata. A carriage return is
    stripped before a line feed but preserved at the very end of a file. The scan does not report whether
    the last line was terminated, so this is inferred from the file size.
    """
    split_keys = ["file_id", "split_start"]
    file_window = Window.partitionBy("file_id")
    split_sizes = aggregate(
        lines,
        [*split_keys, "file_size"],
        lines=F.count("*"),
        size=F.sum(F.octet_length("raw_line") + 1),
    )
    # Without a trailing line feed the total is one byte too high. A byte order mark (three bytes) is not counted.
    is_unterminated = (F.sum("size").over(file_window) - F.col("file_size")).isin(
        1, 1 - 3
    )
    splits = split_sizes.select(
        *split_keys,
        (
            F.sum("lines").over(file_window.orderBy("split_start")) - F.col("lines")
        ).alias("lines_before"),
        F.when(is_unterminated, F.sum("lines").over(file_window)).alias(
            "unended_line_no"
        ),
    )
    indexed_lines = lines.withColumn(
        "read_order", F.monotonically_increasing_id()
    ).join(splits, split_keys)
    line_no = F.col("lines_before") + F.row_number().over(
        Window.partitionBy(*split_keys).orderBy("read_order")
    )
    line = F.col("raw_line")
    text = F.when(F.expr("line_no = unended_line_no"), line).otherwise(
        strip_carriage_return(line)
    )
    return indexed_lines.withColumn("line_no", line_no).select(
        "file_id", "line_no", "arrived_at", text.alias("raw_line")
    )


def separate_invalid_utf8(lines: DataFrame) -> DataFrame:
    """Move lines that are not valid UTF-8 from ``raw_line`` to ``bad_bytes``."""
    text = F.try_validate_utf8("raw_line")
    return lines.withColumns(
        {
            "raw_line": text,
            "bad_bytes": F.when(text.isNull(), F.col("raw_line").cast("binary")),
        }
    )


def is_record() -> Column:
    """Return a predicate that excludes header and blank lines."""
    return (F.col("line_no") != 1) & ~is_blank(F.col("raw_line"))


def validate_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each record into typed fields, setting ``reason`` if parsing would lose data.

    The reason is ``field_count``, or otherwise ``bad_type`` with the failing field names in ``bad_fields``.
    """
    typed_lines = with_csv_fields(
        lines.where(is_record()), F.col("raw_line"), layout
    ).select(
        "file_id",
        "line_no",
        "raw_line",
        "field_count",
        *cast_fields(layout),
        *[F.col(name).isNotNull().alias(f"has_{name}") for name in layout],
    )
    field_count_matches = F.col("field_count") == len(layout)
    failed_casts = F.concat_ws(
        ",",
        *[
            F.expr(f"IF(has_{name} AND {name} IS NULL, '{name}', NULL)")
            for name in layout
        ],
    )
    return (
        typed_lines.withColumn(
            "bad_fields", F.when(field_count_matches, F.nullif(failed_casts, F.lit("")))
        )
        .withColumn(
            "reason",
            F.when(~field_count_matches, "field_count").when(
                F.col("bad_fields").isNotNull(), "bad_type"
            ),
        )
        .drop(*[f"has_{name}" for name in layout])
    )


def _fingerprint(position: Column) -> Column:
    """Build an order-sensitive 192-bit hash of a file's lines that supports partial aggregation across tasks."""
    return F.array(
        *[F.bit_xor(F.xxhash64(F.lit(seed), position, "raw_line")) for seed in range(3)]
    )


def _fingerprints_across_gaps(lines: DataFrame) -> DataFrame:
    """Fingerprint files with gaps in their line numbers, where ``line_no`` cannot be used as the position."""
    indexed_lines = with_preceding_aggregates(
        lines,
        ["file_id"],
        order=["line_no"],
        block=F.expr(f"line_no div {_LINES_PER_BLOCK}"),
        sums={"lines_before": F.lit(1)},
    )
    return aggregate(
        indexed_lines, ["file_id"], fingerprint=_fingerprint(F.col("lines_before") + 1)
    )


def file_manifest(lines: DataFrame) -> DataFrame:
    """Summarize each ten-field invoice file: line and record counts, event time range, and the file it duplicates.

    Among files with the same lines in the same order, the first to arrive is the original. Files are
    compared by fingerprint, so the comparison never collects or shuffles their lines.
    """
    timestamp_field = get_field(
        split_line(F.col("raw_line")), list(INVOICE_LAYOUT).index("invoice_timestamp")
    )
    timestamped_lines = with_column_evaluated_once(
        lines, "time_text", F.when(is_record(), timestamp_field)
    )
    files = checkpoint_dataframe(
        aggregate(
            timestamped_lines.withColumn(
                "event_time", cast_field(F.col("time_text"), "timestamp_ntz")
            ),
            ["file_id"],
            landed_at=F.min("arrived_at"),
            line_count=F.count("*"),
            record_count=F.count_if(is_record()),
            first_event=F.min("event_time"),
            last_event=F.max("event_time"),
            has_gaps=(F.min("line_no") != 1) | (F.max("line_no") != F.count("*")),
            fingerprint=_fingerprint(F.col("line_no")),
        )
    )
    files_with_gaps = files.where("has_gaps").drop("fingerprint")
    if not files_with_gaps.isEmpty():
        recomputed_fingerprints = _fingerprints_across_gaps(
            lines.join(files_with_gaps, "file_id", "left_semi")
        )
        files = checkpoint_dataframe(
            files.where("NOT has_gaps").unionByName(
                files_with_gaps.join(recomputed_fingerprints, "file_id")
            )
        )

    originals = aggregate(
        files,
        ["fingerprint"],
        original=F.min_by("file_id", F.struct("landed_at", "file_id")),
    )
    return (
        join_lookup(files, originals, ["fingerprint"])
        .withColumn("copy_of", F.nullif("original", "file_id"))
        .drop("fingerprint", "has_gaps", "original")
    )

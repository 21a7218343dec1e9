"""Ingestion, validation and compaction of the archived invoice feeds."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import ingest as jobs
from tillstream.operators.csv_files import file_manifest
from tillstream.operators.rows import to_pairs
from tillstream.plans.replay import (
    MIDPOINT_DATE,
    Replay,
    drain_table,
    waves_by_midpoint,
    run_deliveries,
)
from tillstream.plans.shared_sql import (
    PARSED_INVOICE_CSV_SQL,
    PARSED_INVOICE_CSV_SHORT_SQL,
)
from tillstream.schemas import INVOICE_SHORT_LAYOUT, INVOICE_LAYOUT
from tillstream.sources.archive import read_table, table_path


def csv_ingest_to_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load both CSV feeds into a date-partitioned table and read back the typed records."""
    short_feed_path = table_path(sf_dir, "invoice_csv_short")
    return drain_table(
        spark,
        sf_dir,
        "invoice_csv",
        jobs.LoadInvoiceTable,
        short_source=short_feed_path,
        numbered=True,
    )


CSV_INGEST_TO_TABLE_SQL = f"""
SELECT 'invoice_csv' AS feed, {", ".join(INVOICE_LAYOUT)} FROM {PARSED_INVOICE_CSV_SQL} WHERE line_no <> 1
UNION ALL SELECT 'invoice_csv_short', NULL, {", ".join(INVOICE_SHORT_LAYOUT)} FROM {PARSED_INVOICE_CSV_SHORT_SQL} WHERE line_no <> 1
"""


def csv_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lines quarantined for an incorrect field count or type errors."""
    replay = Replay(spark, sf_dir, "invoice_csv")
    return replay.drain(
        jobs.QuarantineCsvLines, quarantine=replay.folder("quarantine"), numbered=True
    ).rejected()


_TYPE_ERRORS_SQL = ", ".join(
    f"CASE WHEN fields[{position}] <> '' AND {name} IS NULL THEN '{name}' END"
    for position, name in enumerate(INVOICE_LAYOUT, 1)
)
CSV_QUARANTINE_SQL = f"""
SELECT file_id, line_no, raw_line, len(fields)::INT AS field_count,
       CASE WHEN field_count = 10 THEN 'bad_type' ELSE 'field_count' END AS reason,
       CASE WHEN field_count = 10 THEN concat_ws(',', {_TYPE_ERRORS_SQL}) END AS bad_fields
FROM {PARSED_INVOICE_CSV_SQL} WHERE line_no <> 1 AND bad_fields IS DISTINCT FROM ''
"""


def csv_schema_upgrade_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop a load halfway and resume it with a schema that widens ``invoice_no`` and ``stock_code`` to strings."""
    replay = Replay(spark, sf_dir, "invoice_csv")
    with replay.inbox(waves_by_midpoint()) as inbox:
        inbox.land(0)
        old_job = replay.job(
            jobs.QuarantineCsvLines,
            inbox.path,
            quarantine=replay.folder("old_bad"),
            numbered=True,
        )
        old_job.drain()
        inbox.land(1)
        migration_paths = {
            "checkpoint": old_job.checkpoint,
            "old_target": old_job.target,
            "old_quarantine": old_job.quarantine,
        }
        new_job = replay.job(
            jobs.UpgradeCsvLoad,
            inbox.path,
            quarantine=replay.folder("bad"),
            numbered=True,
            **migration_paths,
        )
        return new_job.drain().result()


CSV_SCHEMA_UPGRADE_REPLAY_SQL = f"""
SELECT file_id, line_no,
       IF(arrived_at >= '{MIDPOINT_DATE}', 'streamed', IF(faults = [], 'migrated', 'recovered')) AS origin,
       id, IF(origin = 'migrated', invoice_no::VARCHAR, nullif(fields[2], '')) AS invoice_no,
       IF(origin = 'migrated', stock_code::VARCHAR, nullif(fields[3], '')) AS stock_code, {", ".join([*INVOICE_LAYOUT][3:])}
FROM (SELECT *, list_distinct([{_TYPE_ERRORS_SQL}]) AS faults FROM {PARSED_INVOICE_CSV_SQL})
WHERE line_no <> 1 AND len(fields) = 10 AND list_has_all(['invoice_no', 'stock_code'], faults)
"""


def csv_line_numbering(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore the CSV files byte for byte from their blocks and archive them as numbered lines."""
    replay = Replay(spark, sf_dir, "csv_file_blocks")
    return replay.job(jobs.NumberCsvLines, replay.restored_files()).drain().result()


# DuckDB cannot split binary data, so encode each byte as two hex digits and a space.
CSV_LINE_NUMBERING_SQL = r"""
WITH files AS (
    SELECT file_id, max(modified_at) AS arrived_at,
           string_agg(regexp_replace(hex(content), '(..)', '\1 ', 'g'), '' ORDER BY block_no) AS bytes
    FROM csv_file_blocks GROUP BY ALL),
lines AS (
    SELECT file_id, arrived_at, unnest(parts) AS part, generate_subscripts(parts, 1) AS line_no, len(parts) AS last_no
    FROM (SELECT *, regexp_split_to_array(regexp_replace(bytes, '^EF BB BF ', ''), '(0D )?0A ') AS parts FROM files))
SELECT file_id, line_no, arrived_at, try(decode(line)) AS raw_line, IF(raw_line IS NULL, line, NULL) AS bad_bytes
FROM (SELECT *, unhex(replace(part, ' ', '')) AS line FROM lines) WHERE part <> '' OR line_no < last_no
"""


def csv_file_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each input file with its row counts, event-time range and, for duplicates, the original file."""
    return file_manifest(read_table(spark, sf_dir, "invoice_csv"))


CSV_FILE_MANIFEST_SQL = f"""
WITH files AS (
    SELECT file_id, min(arrived_at) AS landed_at, count(*) AS line_count, list(raw_line ORDER BY line_no) AS content
    FROM invoice_csv GROUP BY ALL),
records AS (
    SELECT file_id, count(*) AS records, min(invoice_timestamp) AS first_event, max(invoice_timestamp) AS last_event
    FROM {PARSED_INVOICE_CSV_SQL} WHERE line_no <> 1 GROUP BY ALL)
SELECT file_id, landed_at, line_count, coalesce(records, 0) AS record_count, first_event, last_event,
       nullif(first(file_id) OVER (PARTITION BY content ORDER BY landed_at, file_id), file_id) AS copy_of
FROM files LEFT JOIN records USING (file_id)
"""


def json_output_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the invoice lines to JSON, compact the output files and return control totals per date."""
    replay = Replay(spark, sf_dir, "invoice_lines")
    export_job = replay.feed_halves(jobs.ExportLinesToJson, "arrived_at")
    return jobs.compact_json_lines(spark, export_job.target, replay.folder("compacted"))


def json_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the JSON fields and types observed in the air-quality responses and topic messages."""
    broker_path = table_path(sf_dir, "topic_messages")
    return drain_table(
        spark, sf_dir, "air_documents", jobs.JsonSchemaDrift, broker=broker_path
    )


def stock_price_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each invoice line to a key-value pair of stock code (as a string) and unit price."""
    return to_pairs(
        read_table(spark, sf_dir, "invoice_lines"), "stock_code", "unit_price"
    )


STOCK_PRICE_PAIRS_SQL = "SELECT stock_code::VARCHAR AS pair_key, unit_price AS pair_value FROM invoice_lines"


def stamp_processing_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each invoice line with the processing time of its delivery's micro-batch."""
    columns = ["id", "invoice_no", "invoice_timestamp", "delivery_no"]
    return (
        run_deliveries(spark, sf_dir, jobs.StampLines, columns)
        .result()
        .select(*columns, "processing_time")
    )

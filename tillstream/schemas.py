"""Explicit schemas for the feeds. Nothing is inferred, and all timestamps are timezone-naive UTC."""

from collections.abc import Mapping

CsvLayout = Mapping[str, str]
"""Mapping of field names to SQL types, in CSV column order."""

INVOICE_LAYOUT: CsvLayout = {
    "id": "bigint",
    "invoice_no": "bigint",
    "stock_code": "bigint",
    "description": "string",
    "quantity": "int",
    "invoice_date": "date",
    "unit_price": "double",
    "customer_id": "bigint",
    "country": "string",
    "invoice_timestamp": "timestamp_ntz",
}
INVOICE_TIMESTAMP_LAYOUT: CsvLayout = {
    **INVOICE_LAYOUT,
    "invoice_date": "timestamp_ntz",
}
INVOICE_ALPHANUMERIC_LAYOUT: CsvLayout = {
    **INVOICE_LAYOUT,
    "invoice_no": "string",
    "stock_code": "string",
}
INVOICE_SHORT_LAYOUT: CsvLayout = {
    name: data_type for name, data_type in INVOICE_LAYOUT.items() if name != "id"
}

INVOICE_LINES_SCHEMA = (
    ", ".join(f"{name} {data_type}" for name, data_type in INVOICE_LAYOUT.items())
    + ", arrived_at timestamp_ntz, delivery_no int"
)

NUMBERED_LINES_SCHEMA = (
    "file_id bigint, line_no bigint, arrived_at timestamp_ntz, raw_line string"
)

FILE_BLOCKS_SCHEMA = (
    "file_id bigint, block_no bigint, modified_at timestamp_ntz, content binary"
)

TEXT_LINES_SCHEMA = "line_id bigint, received_at timestamp_ntz, raw_line string"

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

MESSAGES_SCHEMA = (
    "topic string, partition_no bigint, msg_offset bigint, sent_at timestamp_ntz,"
    " msg_key binary, msg_value binary"
)

OFFSET_COMMITS_SCHEMA = (
    "commit_id bigint, group_name string, topic string, partition_no bigint, next_offset bigint,"
    " committed_at timestamp_ntz"
)

LISTENER_EVENTS_SCHEMA = (
    "event_id bigint, logged_at timestamp_ntz, event_kind string, query_id string, run_id string,"
    " payload string"
)

AIR_DOCUMENTS_SCHEMA = "document_id bigint, fetched_at timestamp_ntz, body string"

AIR_REPORTS_SCHEMA = """
    report_id bigint, fetched_at timestamp_ntz, location_name string, city string, country string,
    distance double,
    measurements array<struct<
        pollutant string, reading double, last_updated timestamp_ntz, unit string, source_name string,
        averaging_period struct<amount double, unit string>>>,
    coordinates struct<latitude double, longitude double>
"""

ORDER_LINES_SCHEMA = "l_orderkey bigint, l_partkey bigint, l_linenumber int, l_quantity double, l_shipdate timestamp_ntz"

ARCHIVE_SCHEMAS = {
    "invoice_lines": INVOICE_LINES_SCHEMA,
    "invoice_csv": NUMBERED_LINES_SCHEMA,
    "invoice_csv_short": NUMBERED_LINES_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "keyed_lines": TEXT_LINES_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
    "topic_messages": MESSAGES_SCHEMA,
    "offset_commits": OFFSET_COMMITS_SCHEMA,
    "listener_events": LISTENER_EVENTS_SCHEMA,
    "air_documents": AIR_DOCUMENTS_SCHEMA,
    "air_reports": AIR_REPORTS_SCHEMA,
    "csv_file_blocks": FILE_BLOCKS_SCHEMA,
    "lineitem": ORDER_LINES_SCHEMA,
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "customer": "c_custkey bigint, c_nationkey int",
    "nation": "n_nationkey int, n_name string",
    "part": "p_partkey bigint, p_name string, p_retailprice double",
}

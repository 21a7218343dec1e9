"""DuckDB subqueries shared by the SQL statements of several plans."""

from tillstream.schemas import INVOICE_SHORT_LAYOUT, INVOICE_LAYOUT, CsvLayout

_TYPE_PATTERNS = {
    "bigint": "[+-]?[0-9]+",
    "int": "[+-]?[0-9]+",
    "double": " *[+-]?[0-9.]+ *",
    "date": " *[0-9]{4}-[0-9]{2}-[0-9]{2} *",
    "timestamp_ntz": " *[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9:]{8})? *",
}


def _cast_field_sql(field: str, data_type: str) -> str:
    if data_type == "string":
        return f"nullif({field}, '')"
    cast_expr = f"TRY_CAST(trim({field}) AS {data_type.removesuffix('_ntz')})"
    return f"CASE WHEN regexp_full_match({field}, '{_TYPE_PATTERNS[data_type]}') THEN {cast_expr} END"


def parse_csv_sql(relation: str, layout: CsvLayout) -> str:
    """Build a subquery that parses each non-blank ``raw_line`` into a ``fields`` list and typed columns."""
    field_exprs = {
        name: f"fields[{position}]" for position, name in enumerate(layout, 1)
    }
    columns = ", ".join(
        f"{_cast_field_sql(field_exprs[name], data_type)} AS {name}"
        for name, data_type in layout.items()
    )
    return f"""(
        SELECT *, {columns}, {_cast_field_sql(field_exprs["invoice_date"], "timestamp_ntz")} AS invoice_time
        FROM (SELECT *, list_transform(
                  regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                  lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
              FROM {relation} WHERE trim(raw_line, ' ') <> ''))"""


def sliding_windows_sql(
    relation: str, time_column: str, slide_minutes: int, slides_per_window: int
) -> str:
    """Build a subquery that emits each row once per sliding window containing it, skipping null timestamps."""
    return f"""(
        SELECT *, time_bucket(to_minutes({slide_minutes}), {time_column}) - to_minutes({slide_minutes} * back) AS window_start,
               window_start + to_minutes({slide_minutes * slides_per_window}) AS window_end
        FROM (SELECT *, unnest(range({slides_per_window})) AS back FROM {relation} WHERE {time_column} IS NOT NULL))"""


def json_object_sql(text: str) -> str:
    """Build an expression that casts ``text`` to JSON if it is a well-formed object, and is null otherwise."""
    return f"CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\\s*\\{{') THEN ({text})::JSON END"


PARSED_INVOICE_CSV_SQL = parse_csv_sql("invoice_csv", INVOICE_LAYOUT)
PARSED_INVOICE_CSV_SHORT_SQL = parse_csv_sql("invoice_csv_short", INVOICE_SHORT_LAYOUT)

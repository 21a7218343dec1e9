"""Split CSV lines into fields and cast them to their data types.

Fields are read as strings, then validated and cast. Spark's own casts are too lenient for lines
with misaligned fields: they would parse the quantity ``1200`` as a date in the year 1200.
Spark's CSV parser is avoided entirely because it fails on lines with a very large number of fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.schemas import CsvLayout

# Matches a comma and the following field. Quotes that do not enclose a whole field are treated as literals.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?![^,])|[^,]*+)'

# Accepted format for each data type. A timestamp without a time component defaults to midnight.
_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r" *[+-]?(?:\d+(?:\.\d*)?|\.\d+) *",
    "date": r" *\d{4}-\d\d-\d\d *",
    "timestamp_ntz": r" *\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)? *",
}


def split_line(line: Column) -> Column:
    """Split a line into any number of fields, preserving quotes. Commas inside quoted fields are not delimiters."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def get_field(fields: Column, index: int) -> Column:
    """Return the unquoted field at a zero-based index of :func:`split_line` output, or null if empty or missing."""
    field = F.get(fields, index)
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def cast_field(field: Column, data_type: str) -> Column:
    """Cast the field to the SQL type ``data_type``, returning null if the value is invalid."""
    if data_type == "string":
        return field
    return F.when(
        field.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), field.try_cast(data_type)
    )


def cast_fields(layout: CsvLayout) -> list[Column]:
    """Cast each string column in the layout to its declared type."""
    return [
        cast_field(F.col(name), data_type).alias(name)
        for name, data_type in layout.items()
    ]


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces, and so is not a record."""
    return F.trim(line) == ""

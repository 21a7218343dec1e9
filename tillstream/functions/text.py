"""Column expressions for splitting and concatenating strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(line: Column) -> Column:
    """Split a line on single spaces, dropping trailing empty tokens.

    Leading and interior empty tokens are kept. An empty line yields one empty token, and a line
    containing only spaces yields none. Other whitespace characters are not delimiters.
    """
    trimmed = F.rtrim(line)
    return F.when((trimmed == "") & (line != ""), F.array()).otherwise(
        F.split(trimmed, " ")
    )


def words(line: Column) -> Column:
    """Return the non-empty tokens of a line."""
    return F.array_remove(F.split(line, " "), "")


def before_first(text: Column, separator: str) -> Column:
    """Return the substring before the first separator, or null if there is no separator."""
    return F.when(text.contains(separator), F.substring_index(text, separator, 1))


def after_first(text: Column, separator: str) -> Column:
    """Return the substring after the first separator, including later ones, or null if there is no separator."""
    return F.when(
        text.contains(separator),
        F.substr(text, F.instr(text, separator) + len(separator)),
    )


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by splitting CRLF text on LF. All other bytes are preserved."""
    stripped = F.substring(line.cast("binary"), 1, F.octet_length(line) - 1).cast(
        "string"
    )
    return F.when(line.endswith("\r"), stripped).otherwise(line)


def joined(*columns: str, separator: str = "|") -> Column:
    """Concatenate the columns with a separator. Nulls become empty fields, as in ``17||-2``."""
    return F.concat_ws(
        separator,
        *[F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns]
    )

"""Checksum and format validators, implemented as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _digit_values(digits: Column) -> Column:
    return F.regexp_extract_all(digits, F.lit("[0-9]"), 0).cast("array<int>")


def passes_luhn(value: Column) -> Column:
    """Validate the Luhn (mod 10) checksum, which doubles every second digit from the right."""
    weighted = F.transform(
        _digit_values(F.reverse(value)), lambda digit, i: digit * (1 + i % 2)
    )
    return (
        F.aggregate(
            weighted,
            F.lit(0),
            lambda acc, term: (acc + term + (term > 9).cast("int")) % 10,
        )
        == 0
    )


def passes_iban_check(value: Column) -> Column:
    """Validate the IBAN checksum: move the first four characters to the end, map A-Z to 10-35, expect 1 mod 97."""
    rotated = F.regexp_replace(value, "^(....)(.*)$", "$2$1")
    numbers = F.transform(
        F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0),
        lambda char: F.conv(char, 36, 10),
    )
    digits = _digit_values(F.array_join(numbers, ""))
    return (
        F.aggregate(
            digits, F.lit(0), lambda remainder, digit: (remainder * 10 + digit) % 97
        )
        == 1
    )


def is_ip_address(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")


def is_card_number(value: Column) -> Column:
    return F.length(extract_digits(value)).between(14, 19) & passes_luhn(value)


def is_phone_number(value: Column) -> Column:
    return F.length(extract_digits(value)).between(10, 15)

"""Strict parsing of scraped text. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace, including the non-breaking and other Unicode spaces used to pad table cells.
WHITESPACE = r"[\s\p{Z}\x85]"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INTEGER = r"[+-]?[0-9]++"


def extract_or_null(text: Column | str, pattern: Column | str) -> Column:
    """Extract the first capture group of an anchored ``pattern``, or null if it does not match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace from ``text``."""
    return F.regexp_replace(
        text, rf"\A{WHITESPACE}++|(?<!{WHITESPACE}){WHITESPACE}++\z", ""
    )


def to_number(text: Column | str, thousands: str = ",") -> Column:
    """Parse a plain decimal such as ``12``, ``.500``, ``+7`` or ``1,234`` as a double.

    A cast alone would also accept ``NaN``, ``Infinity`` and ``1d``.
    """
    return _extract_full_match(text, _DECIMAL, thousands).cast("double")


def to_numbers(csv_values: Column) -> Column:
    """Parse unpadded comma-separated values in bulk, like :func:`to_number` with NaN for null."""
    non_numeric_pattern = rf",(?!{_DECIMAL}(?![^,]))[^,]*+"
    numbers = F.regexp_replace(
        F.concat(F.lit(","), csv_values), non_numeric_pattern, ",NaN"
    )
    return F.split(F.substr(numbers, F.lit(2)), ",").cast("array<double>")


def to_integer(
    text: Column | str, kind: str = "bigint", thousands: str = ","
) -> Column:
    """Parse an integer that fits the type ``kind``, allowing a sign and thousands separators."""
    return _extract_full_match(text, _INTEGER, thousands).try_cast(kind)


def to_date(text: Column | str) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return extract_or_null(text, r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\z").try_cast(
        "date"
    )


def stat_name(header: Column | str) -> Column:
    """Normalize a header to a column name: ``FG%`` to ``fg_pct``, ``+/-`` to ``plus_minus``."""
    name = F.replace(F.lower(header), F.lit("%"), F.lit("_pct"))
    return F.replace(name, F.lit("+/-"), F.lit("plus_minus"))


def _extract_full_match(text: Column | str, pattern: str, thousands: str) -> Column:
    digits = F.replace(text, F.lit(thousands)) if thousands else text
    return extract_or_null(digits, rf"\A{WHITESPACE}*+({pattern}){WHITESPACE}*+\z")

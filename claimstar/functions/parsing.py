"""Parsers for raw string columns that return null on invalid input.

Spark's built-in casts are too lenient for billing data: they accept `2024` as a date and `1e3` as an amount, and they
ignore tabs and line endings. These parsers validate the format before casting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, try_to_date, when, year
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, LongType

from claimstar.functions.rules import quoted

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def blank_to_null(text: str) -> Column:
    """Trim surrounding spaces and convert empty strings to null."""
    return expr(f"nullif(trim({text}), '')")


def parse_integer(text: str, data_type: IntegralType = LongType()) -> Column:
    """Parse ASCII digits with an optional sign. Invalid or out-of-range values become null."""
    return _cast_if_matches(text, INTEGER_PATTERN, data_type)


def parse_decimal(text: str, data_type: DecimalType) -> Column:
    """Parse a plain decimal number, rounding half away from zero. Invalid or out-of-range values become null."""
    return _cast_if_matches(text, DECIMAL_PATTERN, data_type)


def parse_date(text: str, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse a strict `yyyy-MM-dd` date, falling back to the given Spark datetime patterns."""
    iso_date = _cast_if_matches(text, DATE_PATTERN, DateType())
    fallback_dates = (try_to_date(expr(text), pattern) for pattern in fallback_formats)
    return coalesce(
        iso_date,
        *(when(year(parsed).between(1, 9999), parsed) for parsed in fallback_dates),
    )


def parse_as(text: str, data_type: DataType) -> Column:
    """Parse a string as the given data type. String types pass through unchanged."""
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    if isinstance(data_type, DecimalType):
        return parse_decimal(text, data_type)
    if isinstance(data_type, DateType):
        return parse_date(text)
    return expr(text)


def normalize_to_vocabulary(text: str, vocabulary: Sequence[str]) -> Column:
    """Return the canonical vocabulary term matching the text, ignoring ASCII case, or null if none matches.

    Upper-casing is unsafe here because it maps Unicode look-alikes, such as the dotless i, to ASCII letters.
    """
    match_conditions = {
        word: _full_match_sql(text, rf"(?i)\Q{word}\E") for word in vocabulary
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN {quoted(word)}"
        for word, condition in match_conditions.items()
    )
    return expr(
        f"CASE WHEN {text} IN ({', '.join(map(quoted, vocabulary))}) THEN {text} {when_clauses} END"
    )


def _cast_if_matches(text: str, pattern: str, data_type: DataType) -> Column:
    return expr(
        f"if({_full_match_sql(text, pattern)}, try_cast({text} AS {data_type.simpleString()}), NULL)"
    )


def _full_match_sql(text: str, pattern: str) -> str:
    # Anchor with `\z` because `$` also matches before a trailing carriage return.
    anchored_pattern = rf"\A{pattern}\z"
    return f"{text} RLIKE {quoted(anchored_pattern)}"

"""Rate, percentage and monetary expressions. Percentages and amounts stay decimal so they are rounded only once."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit


def money_total(total: str) -> Column:
    """Cast a monetary total to the output type, `decimal(38,2)`, replacing null with 0."""
    return expr(f"CAST(coalesce({total}, 0) AS decimal(38,2))")


def fraction(part: str, whole: str) -> Column:
    """Return the unrounded ratio `part / whole`, or null if the denominator is 0."""
    return expr(f"try_divide(double({part}), double({whole}))")


def fraction_or_zero(part: str, whole: str) -> Column:
    """Return the unrounded ratio `part / whole`, or 0 if the denominator is 0 or either operand is null."""
    return coalesce(fraction(part, whole), lit(0.0))


def rounded_quotient(
    dividend: str, divisor: str, precision: int, times: int = 1
) -> Column:
    """Return `times * dividend / divisor` rounded half away from zero to two decimal places.

    The result is null if it is undefined or overflows. Both operands may have two decimal places. Spark already
    rounds decimal division, and double rounding can be off by a cent. Truncating the quotient to three decimal
    places instead preserves the digits needed for the final rounding.
    """
    numerator = f"CAST({dividend} AS decimal(28,2)) * {1000 * times}"
    denominator = f"nullif(CAST({divisor} AS decimal(28,2)), 0)"
    return expr(
        f"try_cast(({numerator}) DIV {denominator} * 0.001 AS decimal({precision},2))"
    )


def percent(part: str, whole: str) -> Column:
    """Return `part / whole` as a percentage (0-100) with two decimal places."""
    return rounded_quotient(part, whole, precision=5, times=100)


def rate_exceeds(part: str, whole: str, limit_part: str, limit_whole: str) -> Column:
    """Check `part / whole > limit_part / limit_whole` for counts, without rounding or overflow."""
    return expr(
        f"CAST({part} AS decimal(19,0)) * ({limit_whole}) > CAST({limit_part} AS decimal(19,0)) * ({whole})"
    )

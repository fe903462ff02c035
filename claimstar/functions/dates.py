"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    get,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

MICROSECONDS_PER_DAY = 86_400_000_000

# Inclusive upper bounds, in days, of the aging buckets. The last bucket is unbounded.
AGING_BOUNDS = (14, 30, 45)

# Inclusive upper bounds for days from service to submission. The larger bounds are common filing deadlines.
FILING_BOUNDS = (7, 14, 30, 60, 90, 120, 180, 365)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp_col)
    midnight_micros = micros - pmod(micros, lit(MICROSECONDS_PER_DAY))
    return date_from_unix_date(
        F.round(midnight_micros / MICROSECONDS_PER_DAY).cast("int")
    )


def add_days(timestamp_col: Column | str, days: int) -> Column:
    """Add fixed 24-hour days to a timestamp, ignoring daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp_col) + days * MICROSECONDS_PER_DAY)


def aging_bucket_index(days: Column, bounds: Sequence[int] = AGING_BOUNDS) -> Column:
    """Return the bucket index for an age in days. Negative ages map to the first bucket and nulls to the last."""
    bucket_cases = (when(days <= bound, index) for index, bound in enumerate(bounds))
    return coalesce(*bucket_cases, lit(len(bounds)))


def aging_bucket_label(
    index: Column | str, bounds: Sequence[int] = AGING_BOUNDS
) -> Column:
    """Return the label for a bucket index, such as `15-30 days` or `46+ days`."""
    starts = [0, *(bound + 1 for bound in bounds)]
    labels = [f"{start}-{bound} days" for start, bound in zip(starts, bounds)] + [
        f"{starts[-1]}+ days"
    ]
    return get(lit(labels), index)

"""Build the calendar dimension and shift sets of dates to the prior month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, count, expr, lit, trunc

from claimstar.sources.tables import create_arrow_dataframe

# Maps each period-start attribute to its date truncation unit.
PERIOD_STARTS = {
    "month_start": "month",
    "quarter_start": "quarter",
    "year_start": "year",
}


def build_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build a calendar with one row per day from `start_date` to `end_date`, inclusive."""
    return _build_calendar_rows(
        create_arrow_dataframe(
            spark, [(start_date, end_date)], "first_day date, last_day date"
        )
    )


def find_missing_days(calendar: DataFrame, through: date | None = None) -> DataFrame:
    """Return the rows missing from a calendar between its first date and `through` (default: its last date)."""
    last_day = (
        F.max("date_key") if through is None else lit(through.isoformat()).cast("date")
    )
    date_range = calendar.agg(
        F.min("date_key").alias("first_day"), last_day.alias("last_day")
    )
    return _build_calendar_rows(date_range).join(calendar, "date_key", "left_anti")


def pad_to_full_years(calendar: DataFrame) -> DataFrame:
    """Fill in the missing dates of every year that appears in the calendar."""
    years = calendar.selectExpr(
        "trunc(date_key, 'year') AS first_day",
        "make_date(year(date_key), 12, 31) AS last_day",
    )
    missing_days = _build_calendar_rows(years.distinct()).join(
        calendar, "date_key", "left_anti"
    )
    return calendar.select(*missing_days.columns).unionByName(missing_days)


def _build_calendar_rows(date_ranges: DataFrame) -> DataFrame:
    """Expand date ranges into calendar rows.

    Uses epoch days for the sequence and reference dates for names, so dates skipped by a time zone are handled safely.
    """
    days = date_ranges.where("first_day <= last_day").selectExpr(
        "explode(sequence(unix_date(first_day), unix_date(last_day))) AS day_number"
    )
    return days.selectExpr("date_from_unix_date(day_number) AS date_key").selectExpr(
        "date_key",
        "tinyint(day(date_key)) AS day",
        "tinyint(month(date_key)) AS month",
        "date_format(make_date(2000, month(date_key), 15), 'MMMM') AS month_name",
        "tinyint(quarter(date_key)) AS quarter",
        "smallint(year(date_key)) AS year",
        "date_format(date_add(DATE '2000-01-03', weekday(date_key)), 'EEEE') AS weekday_name",
        "if(weekday(date_key) >= 5, 1, 0) AS is_weekend",
    )


def with_period_starts(calendar: DataFrame) -> DataFrame:
    """Add the month, quarter and year start dates to each row."""
    return calendar.withColumns(
        {
            name: expr(f"trunc(date_key, '{unit}')")
            for name, unit in PERIOD_STARTS.items()
        }
    )


def shift_to_prior_month(days: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Shift each group's dates back one month, returning the `group_by` columns and each distinct `earlier_date`.

    The day of month is preserved, or clamped to the end of a shorter month. A full month maps to the full prior month,
    so the result for April includes 31 March.
    """
    month_window = Window.partitionBy(*group_by, trunc("date_key", "month"))
    with_counts = days.withColumn("days_selected", count("*").over(month_window))
    is_full_month_end = (
        "date_key = last_day(date_key) AND days_selected = day(date_key)"
    )
    shifted = with_counts.withColumn("earlier", add_months("date_key", -1)).selectExpr(
        *group_by,
        "earlier",
        f"explode(sequence(0, if({is_full_month_end}, datediff(last_day(earlier), earlier), 0))) AS extra_days",
    )
    return shifted.selectExpr(
        *group_by, "date_add(earlier, extra_days) AS earlier_date"
    ).distinct()

"""Forecast each payer's denial rate and denied amount by service month.

Most claims in the latest months are still pending, so their denied amounts are incomplete and extrapolating that series
would predict a false drop. The forecast is instead the product of three components that are available early:

* claim volume: the payer's recent claims per day, adjusted for submission lag and scaled by the seasonal change in all
  payers' volume over the same months of the prior year;
* denial rate: the recency-weighted denial rate of decided claims, times the share of claims eventually decided;
* amount per denial, with the same recency weighting.

Estimates for small payers are shrunk towards the all-payer mean. The bounds are 90% prediction intervals.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit, median

from claimstar.functions.dates import month_start
from claimstar.functions.numbers import fraction, money_total
from claimstar.model.star import Star
from claimstar.plans.receivables import with_closing_dates
from claimstar.sources.scratch import materialize

# Lookback window for a payer's current volume, and half-life of the recency weights used for its rates.
RECENT_MONTHS = 3
HALF_LIFE_DAYS = 180

# Shrinkage priors: pseudo-counts of decisions and denials, at the all-payer average, added to each payer's counts.
PRIOR_DECISIONS = 50
PRIOR_DENIALS = 100

# A day has regular volume if its submissions and their trailing two-week average reach this share of the daily median.
REGULAR_VOLUME_RATIO = 0.25
TWO_WEEK_DAYS = 14

Z_90 = 1.645


def forecast_denials(
    star: Star, months: int = 3, as_of: date | None = None
) -> DataFrame:
    """Return one forecast row per payer and service month after the month of `as_of`, up to twelve months ahead.

    Only claims served and submitted by `as_of` are used. It defaults to the last date with regular submission volume,
    which is robust to a few mistyped dates.
    """
    if not 1 <= months <= 12:
        raise ValueError("the horizon must be from 1 to 12 months")
    submissions = materialize(
        star.totals(["date_key", "submitted_date"], ["claims"]), "filings"
    )
    as_of = as_of or _last_regular_volume_date(submissions)
    snapshot = star.where(
        f"service_date <= DATE '{as_of}' AND submitted_date <= DATE '{as_of}'"
    )
    measures = [
        "claims",
        "pending",
        "denials",
        "denied_billed",
        "denied_billed_squares",
    ]
    daily = materialize(
        snapshot.totals(["payer_name", "date_key"], measures), "daily-totals"
    )
    min_date = daily.selectExpr("min(date_key)").first()[0] or as_of

    components = _forecast_volumes(daily, submissions, min_date, as_of, months).join(
        _estimate_denial_rates(daily, as_of), "payer_name"
    )
    estimates = components.selectExpr(
        "*",
        "expected_claims * rate AS denials",
        "sqrt(rate * (1 - rate) * (1 / greatest(expected_claims, 1d) + 1 / decisions_seen)) AS rate_error",
        "sqrt(denials * mean_square * (1 + expected_claims / decisions_seen)) AS dollar_error",
    )
    return estimates.select(
        "payer_name",
        "forecast_month",
        "months_ahead",
        "expected_claims",
        expr("rate AS denial_rate"),
        expr(f"greatest(rate - {Z_90}d * rate_error, 0d) AS denial_rate_low"),
        expr(f"least(rate + {Z_90}d * rate_error, 1d) AS denial_rate_high"),
        money_total("denials * mean_amount").alias("denied_billed"),
        money_total(
            f"greatest(denials * mean_amount - {Z_90}d * dollar_error, 0d)"
        ).alias("denied_billed_low"),
        money_total(f"denials * mean_amount + {Z_90}d * dollar_error").alias(
            "denied_billed_high"
        ),
    ).orderBy("payer_name", "forecast_month")


def backtest(
    star: Star, notices: DataFrame, through: date, months: int = 3
) -> DataFrame:
    """Compare a point-in-time forecast as of `through` with actuals and a naive baseline that repeats the last month.

    Claims decided after `through`, according to the payers' `notices`, are treated as pending. The baseline has
    look-ahead bias because it uses the last month's final outcomes.
    """
    is_closed = f"closed_date <= DATE '{through}'"
    claims_snapshot = with_closing_dates(star.claims(), notices).withColumns(
        {
            "claim_status": expr(f"if({is_closed}, claim_status, 'Pending')"),
            "is_denied": expr(f"if({is_closed}, is_denied, 0)"),
        }
    )
    forecast = forecast_denials(star.with_fact(claims_snapshot), months, as_of=through)
    eval_star = star.served_between(
        _month_start(through, 0), _month_start(through, months + 1) - timedelta(days=1)
    )
    monthly = eval_star.totals(
        ["payer_name", "month_start"], ["claims", "denials", "denied_billed"]
    )
    actuals = monthly.select(
        "payer_name",
        expr("month_start AS forecast_month"),
        fraction("denials", "claims").alias("actual_denial_rate"),
        expr("denied_billed AS actual_denied_billed"),
    )
    baseline = actuals.where(
        col("forecast_month") == lit(_month_start(through, 0).isoformat()).cast("date")
    )
    comparison = forecast.join(actuals, ["payer_name", "forecast_month"], "left").join(
        baseline.selectExpr(
            "payer_name", "actual_denied_billed AS last_month_denied_billed"
        ),
        "payer_name",
        "left",
    )
    amount_columns = ("actual_denied_billed", "last_month_denied_billed")
    return comparison.withColumns({name: money_total(name) for name in amount_columns})


def _month_start(day: date, month_offset: int) -> date:
    """Return the first day of the month that is `month_offset` months from `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def _last_regular_volume_date(submissions: DataFrame) -> date:
    """Return the last date with regular submission volume.

    Falls back to the highest-volume date if the data is too sparse, or to a fixed date if there are no claims.
    The unpartitioned windows process only one row per day.
    """
    daily_counts = (
        submissions.groupBy("submitted_date")
        .agg(expr("sum(claims) AS claims"))
        .selectExpr(
            "*",
            f"{REGULAR_VOLUME_RATIO}d * median(claims) OVER () AS enough",
            f"sum(claims) OVER (ORDER BY submitted_date RANGE {TWO_WEEK_DAYS - 1} PRECEDING) / {TWO_WEEK_DAYS} AS lately",
        )
    )
    last_regular_date = "max(if(least(claims, lately) >= enough, submitted_date, NULL))"
    peak_date = "max(struct(claims, submitted_date)).submitted_date"
    return daily_counts.selectExpr(
        f"coalesce({last_regular_date}, {peak_date}, DATE '2000-01-01')"
    ).first()[0]


def _effective_exposure_days(submissions: DataFrame, start: date, as_of: date) -> float:
    """Return the number of service days from `start` through `as_of`, adjusted for submission lag.

    Each day is weighted by its completion factor: the share of historical claims whose submission lag was no longer
    than the time elapsed since that day.
    """
    days = (as_of - start).days + 1
    history = submissions.where(
        f"date_key < DATE '{start}' AND submitted_date <= DATE '{as_of}'"
    )
    capped_lag = f"least(greatest(datediff(submitted_date, date_key), 0), {days - 1})"
    return days - (
        history.selectExpr(f"sum(claims * {capped_lag}) / sum(claims)").first()[0] or 0
    )


def _forecast_volumes(
    daily: DataFrame, submissions: DataFrame, min_date: date, as_of: date, months: int
) -> DataFrame:
    """Estimate `expected_claims` for each payer and forecast month."""

    def claims_per_day(start: date, end: date) -> str:
        return f"sum(if(date_key >= DATE '{start}' AND date_key < DATE '{end}', claims, 0)) / {(end - start).days}"

    recent_start = max(min_date, _month_start(as_of, 1 - RECENT_MONTHS))
    year_ago_start = _month_start(as_of, -11 - RECENT_MONTHS)
    recent_claims = expr(f"sum(if(date_key >= DATE '{recent_start}', claims, 0))")
    targets_year_ago = (
        claims_per_day(_month_start(as_of, n - 12), _month_start(as_of, n - 11))
        for n in range(1, months + 1)
    )
    payer_volumes = daily.groupBy("payer_name").agg(
        (
            recent_claims / _effective_exposure_days(submissions, recent_start, as_of)
        ).alias("recent"),
        expr(claims_per_day(year_ago_start, _month_start(as_of, -11))).alias(
            "recent_year_ago"
        ),
        array(*map(expr, targets_year_ago)).alias("targets_year_ago"),
    )
    payer_months = payer_volumes.selectExpr(
        "*", "posexplode(targets_year_ago) AS (position, target_year_ago)"
    ).selectExpr(
        "*",
        "position + 1 AS months_ahead",
        f"add_months(DATE '{_month_start(as_of, 0)}', months_ahead) AS forecast_month",
    )
    month_window = "OVER (PARTITION BY months_ahead)"
    year_ago_ratio = fraction(
        f"nullif(sum(target_year_ago) {month_window}, 0)",
        f"sum(recent_year_ago) {month_window}",
    )
    seasonal_factor = (
        coalesce(year_ago_ratio, lit(1.0))
        if _month_start(min_date, 0) <= year_ago_start
        else lit(1.0)
    )
    expected_claims = expr("recent * day(last_day(forecast_month))") * seasonal_factor
    return payer_months.select(
        "payer_name",
        "forecast_month",
        "months_ahead",
        expected_claims.alias("expected_claims"),
    )


def _estimate_denial_rates(daily: DataFrame, as_of: date) -> DataFrame:
    """Estimate each payer's eventual denial `rate`, mean and mean-square denied amount, and effective decision count."""
    by_month = daily.groupBy(month_start("date_key")).agg(
        expr("1 - sum(pending) / sum(claims) AS decided_share")
    )
    median_decided_share = by_month.agg(median("decided_share")).scalar()

    weight = expr(f"pow(0.5d, datediff(DATE '{as_of}', date_key) / {HALF_LIFE_DAYS})")
    payer_totals = (
        daily.withColumn("weight", weight)
        .groupBy("payer_name")
        .agg(
            expr("sum(weight * (claims - pending)) AS decisions"),
            expr("sum(weight * denials) AS denied"),
            expr("coalesce(sum(weight * double(denied_billed)), 0d) AS dollars"),
            expr("coalesce(sum(weight * denied_billed_squares), 0d) AS squares"),
        )
    )

    def smooth_ratio(numerator: str, denominator: str, prior_count: int) -> str:
        global_ratio = f"coalesce(try_divide(sum({numerator}) OVER (), sum({denominator}) OVER ()), 0d)"
        return f"({numerator} + {prior_count} * {global_ratio}) / ({denominator} + {prior_count})"

    estimates = payer_totals.selectExpr(
        "payer_name",
        f"least({smooth_ratio('denied', 'decisions', PRIOR_DECISIONS)}, 1d) AS rate",
        f"{smooth_ratio('dollars', 'denied', PRIOR_DENIALS)} AS mean_amount",
        f"{smooth_ratio('squares', 'denied', PRIOR_DENIALS)} AS mean_square",
        f"decisions + {PRIOR_DECISIONS} AS decisions_seen",
    )
    return estimates.withColumn("rate", col("rate") * median_decided_share)

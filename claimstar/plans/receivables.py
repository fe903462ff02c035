"""Accounts receivable analyses: outstanding balances and underpayments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, datediff

from claimstar.functions.dates import (
    AGING_BOUNDS,
    aging_bucket_index,
    aging_bucket_label,
)
from claimstar.functions.numbers import fraction, fraction_or_zero, money_total
from claimstar.model.star import IS_PAID, Star
from claimstar.operators.joins import lookup_join, union_all
from claimstar.schema import PLACEHOLDER_DATE
from claimstar.sources.scratch import materialize
from claimstar.sources.tables import create_arrow_dataframe

# Weight, in claims, of a payer's overall payment ratio when smoothing its ratio for a single procedure.
PRIOR_CLAIMS = 5


def pending_claims_aging(star: Star, bounds: Sequence[int] = AGING_BOUNDS) -> DataFrame:
    """Sum pending claims and billed amounts by payer and aging bucket, as of the latest submission date (not today)."""
    as_of_date = star.claims().agg(F.max("submitted_date")).scalar()
    daily = star.where("claim_status = 'Pending'").totals(
        ["payer_name", "submitted_date"], ["claims", "billed"]
    )
    aged = daily.withColumn("as_of_date", as_of_date).withColumn(
        "age", datediff("as_of_date", "submitted_date")
    )
    bucket = aging_bucket_label(aging_bucket_index(col("age"), bounds), bounds).alias(
        "aging_bucket"
    )
    return aged.groupBy("payer_name", bucket, "as_of_date").agg(
        F.expr("sum(claims) AS claim_count"),
        money_total("sum(billed)").alias("total_billed"),
        F.expr("max(age) AS oldest_days"),
    )


def with_closing_dates(claims: DataFrame, notices: DataFrame) -> DataFrame:
    """Add `closed_date`, the date a claim left accounts receivable. It is null for pending claims.

    Other claims use the earliest decision date in the payer notices, ignoring placeholders and dates before submission.
    Without one, paid claims fall back to the later of the payment and submission dates, and the rest to the
    submission date.
    """
    dated_notices = notices.where(f"decided_date != DATE '{PLACEHOLDER_DATE}'")
    notice_dates = dated_notices.groupBy("claim_key").agg(
        collect_set("decided_date").alias("notice_days")
    )
    first_notice_date = "array_min(filter(notice_days, day -> day >= submitted_date))"
    fallback_date = f"greatest(if({IS_PAID}, paid_date, NULL), submitted_date)"
    closed_date = f"if(claim_status = 'Pending', NULL, coalesce({first_notice_date}, {fallback_date})) AS closed_date"
    return claims.join(notice_dates, "claim_key", "left").selectExpr(
        *claims.columns, closed_date
    )


def monthly_balance(star: Star, notices: DataFrame, as_of: date) -> DataFrame:
    """Compute submitted, settled and month-end outstanding billed amounts per payer and month, through `as_of`.

    Paid, denied and voided claims are settled on the date from `with_closing_dates`. Claims settled after `as_of`
    remain outstanding. `days_outstanding` is the balance divided by the average daily submitted amount over the last
    three months, or the payer's full history if shorter. The windows run on one aggregated row per payer and month.
    """
    claims = with_closing_dates(
        star.where(f"submitted_date <= DATE '{as_of}'").claims(), notices
    )
    measures = {
        "submitted": "if(step = 'submitted', billed_amount, 0)",
        "settled": "if(step = 'closed', billed_amount, 0)",
    }
    monthly = _monthly_flows(
        claims, ["payer_id"], ["submitted", "closed"], measures, as_of
    )

    payer_window = "PARTITION BY payer_id ORDER BY month_start"
    balance = f"sum(submitted - settled) OVER ({payer_window})"
    trailing_window = f"OVER ({payer_window} ROWS 2 PRECEDING)"
    window_days = F.expr(
        f"datediff(least(last_day(month_start), DATE '{as_of}'), min(month_start) {trailing_window}) + 1"
    )
    return monthly.select(
        "payer_id",
        "month_start",
        money_total("submitted").alias("submitted_billed"),
        money_total("settled").alias("settled_billed"),
        money_total(balance).alias("outstanding_billed"),
        (fraction(balance, f"sum(submitted) {trailing_window}") * window_days).alias(
            "days_outstanding"
        ),
    )


def denial_development(star: Star, notices: DataFrame, as_of: date) -> DataFrame:
    """Build a development triangle: month-end totals for each payer and service month cohort, from that month onward.

    Counts are cumulative through `as_of`, so recent cohorts can be compared with older ones at the same `age_months`.
    A denial is counted from the date given by `with_closing_dates`.
    """
    as_of_star = star.where(
        f"service_date <= DATE '{as_of}' AND submitted_date <= DATE '{as_of}'"
    )
    # Clamp earlier event dates to the service date so they count from the service month.
    claims = with_closing_dates(as_of_star.claims(), notices).withColumns(
        {
            "service_month": F.expr("trunc(service_date, 'month')"),
            "submitted_date": F.expr("greatest(submitted_date, service_date)"),
            "closed_date": F.expr(
                "if(closed_date < service_date, service_date, closed_date)"
            ),
        }
    )
    measures = {
        "submitted": "int(step = 'submitted')",
        "closed": "int(step = 'closed')",
        "denied": "int(step = 'closed' AND is_denied = 1)",
        "denied_billed": "if(step = 'closed' AND is_denied = 1, billed_amount, 0)",
    }
    monthly = _monthly_flows(
        claims,
        ["payer_id", "service_month"],
        ["service", "submitted", "closed"],
        measures,
        as_of,
    )
    cumulative_window = (
        "OVER (PARTITION BY payer_id, service_month ORDER BY month_start)"
    )
    return monthly.select(
        "payer_id",
        "service_month",
        F.expr(f"{_months_between('month_start', 'service_month')} AS age_months"),
        F.expr(f"sum(submitted) {cumulative_window} AS submitted_claims"),
        F.expr(f"sum(submitted - closed) {cumulative_window} AS open_claims"),
        F.expr(f"sum(denied) {cumulative_window} AS denied_claims"),
        money_total(f"sum(denied_billed) {cumulative_window}").alias(
            "total_denied_billed"
        ),
    ).withColumn("denial_rate", fraction_or_zero("denied_claims", "submitted_claims"))


def _monthly_flows(
    claims: DataFrame,
    by: Sequence[str],
    steps: Sequence[str],
    measures: Mapping[str, str],
    as_of: date,
) -> DataFrame:
    """Unpivot claims into one event per lifecycle `step`, then sum each measure by group and month of `<step>_date`.

    Missing months are zero-filled, from each group's first month through the month of `as_of`.
    """
    stack_args = ", ".join(f"'{step}', {step}_date" for step in steps)
    events = claims.selectExpr(
        "*", f"stack({len(steps)}, {stack_args}) AS (step, day)"
    ).where(f"day <= DATE '{as_of}'")
    totals = events.groupBy(*by, F.expr("trunc(day, 'month') AS month_start")).agg(
        *(
            F.expr(f"sum({expression}) AS {name}")
            for name, expression in measures.items()
        )
    )
    next_event_month = (
        f"lead(month_start) OVER (PARTITION BY {', '.join(by)} ORDER BY month_start)"
    )
    spans = totals.withColumn(
        "last_month",
        F.expr(f"coalesce(add_months({next_event_month}, -1), DATE '{as_of}')"),
    )
    gap_filled = spans.selectExpr(
        "*",
        f"explode(sequence(0, {_months_between('last_month', 'month_start')})) AS later",
    )
    measure_exprs = (f"if(later = 0, {name}, 0) AS {name}" for name in measures)
    return gap_filled.selectExpr(
        *by, "add_months(month_start, later) AS month_start", *measure_exprs
    )


def _months_between(end: str, start: str) -> str:
    return f"12 * (year({end}) - year({start})) + month({end}) - month({start})"


def revenue_waterfall(star: Star) -> DataFrame:
    """Break down each payer's billed amount by outcome, with a grand total row where `payer_id` is null.

    The six amounts after `total_billed` sum to it exactly. Payments on claims not in Paid status are listed separately.
    """
    measures = {
        "total_billed": "billed",
        "denied_billed": "if(claim_status = 'Denied', billed, 0)",
        "pending_billed": "if(claim_status = 'Pending', billed, 0)",
        "other_billed": "if(claim_status IN ('Denied', 'Pending', 'Paid'), 0, billed)",
        "contractual_discount": f"if({IS_PAID}, billed - allowed, 0)",
        "allowed_unpaid": f"if({IS_PAID}, allowed - payments, 0)",
        "collected": f"if({IS_PAID}, payments, 0)",
        "paid_on_other_statuses": f"if({IS_PAID}, 0, payments)",
    }
    status_totals = star.totals(
        ["payer_id", "claim_status"], ["billed", "allowed", "payments"]
    )
    # Duplicate each row for the grand total. A placeholder row ensures the total exists even for empty input.
    exploded = status_totals.withColumn(
        "payer_id", F.expr("explode(array(payer_id, NULL))")
    )
    padded = union_all(
        [
            exploded,
            create_arrow_dataframe(
                status_totals.sparkSession, [(None,)], "payer_id long"
            ),
        ]
    )
    totals = padded.groupBy("payer_id").agg(
        *(money_total(f"sum({expr})").alias(name) for name, expr in measures.items())
    )
    return totals.withColumn(
        "net_collection_rate", fraction("collected", "collected + allowed_unpaid")
    )


def underpaid_claims(
    star: Star, threshold: Decimal = Decimal("0.8"), prior_claims: int = PRIOR_CLAIMS
) -> DataFrame:
    """Return claims paid less than `threshold` times their expected payment, with the `shortfall`.

    The expected payment is the billed amount times the payer's paid-to-billed ratio for the procedure, estimated from
    `pair_claims` paid claims. The ratio is smoothed toward the payer's overall ratio across `payer_claims` claims, so
    every paid claim with a positive billed amount is assessed, even for low-volume procedures.
    """
    paid = star.where(f"{IS_PAID} AND billed_amount > 0")
    pair_totals = paid.totals(
        ["payer_id", "cpt_code"], ["claims", "billed", "payments"]
    )
    payer_window = "OVER (PARTITION BY payer_id)"
    pair_ratio = fraction("100 * payments", "100 * billed")
    payer_ratio = fraction(
        f"100 * sum(payments) {payer_window}", f"100 * sum(billed) {payer_window}"
    )
    smoothed_ratios = pair_totals.select(
        "payer_id",
        "cpt_code",
        (
            (col("claims") * pair_ratio + prior_claims * payer_ratio)
            / (col("claims") + prior_claims)
        ).alias("share"),
        F.expr("claims AS pair_claims"),
        F.expr(f"sum(claims) {payer_window} AS payer_claims"),
    )
    ratios = materialize(smoothed_ratios, "payment-shares")
    claims = paid.claims().select(
        "claim_id", "payer_id", "cpt_code", "billed_amount", "paid_amount"
    )
    with_expected = lookup_join(
        claims,
        ratios,
        ["payer_id", "cpt_code"],
        key_source=ratios,
        key_count="pair_claims",
    ).selectExpr(
        *claims.columns,
        "CAST(floor(double(100 * billed_amount) * share + 0.5d) * 0.01 AS decimal(22,2)) AS expected_paid",
        "CAST(expected_paid - paid_amount AS decimal(22,2)) AS shortfall",
        "pair_claims",
        "payer_claims",
    )
    return with_expected.where(col("paid_amount") < col("expected_paid") * threshold)

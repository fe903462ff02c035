"""Streaming jobs that maintain small reports: denial rates, data quality and denial alerts."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, unix_micros

from claimstar.functions.dates import utc_date
from claimstar.functions.numbers import fraction, money_total, percent, rate_exceeds
from claimstar.functions.rules import first_match
from claimstar.model.star import IS_DECIDED, Star
from claimstar.operators.dedup import dedup_stream_by_id
from claimstar.operators.revisions import stream_revisions
from claimstar.plans import cleaning
from claimstar.plans.summaries import RunningSummary
from claimstar.schema import MIN_CLAIMS
from claimstar.sources.scratch import materialize, materialize_summary
from claimstar.sources.warehouse import Warehouse
from claimstar.streaming.runner import StreamingJob

LIVE_DENIAL_RATE = "live_denial_rate"
DAILY_QUALITY = "daily_quality"
DENIAL_ALERTS = "denial_alerts"

PAYER_TOTALS = RunningSummary(
    "payer_totals",
    by=("payer_id",),
    counts={"total_claims": "claims", "denied_claims": "denials"},
    amounts={"total_denied_billed": "denied_billed"},
)

# Spark aligns windows to 1970-01-01 UTC, a Thursday.
MONDAY_OFFSET = "4 days"


def denial_rate(
    feed_df: DataFrame, warehouse: Warehouse, payers_df: DataFrame
) -> StreamingJob:
    """Maintain `live_denial_rate`. Each claim counts once, so a denial is retracted if the claim is later paid."""

    def process_batch(batch_df: DataFrame) -> None:
        totals_df = PAYER_TOTALS.add(warehouse, materialize(batch_df, "revisions"))
        report_df = (
            totals_df.join(payers_df, "payer_id")
            .groupBy("payer_name", "payer_type")
            .agg(
                expr("sum(total_claims) AS total_claims"),
                expr("sum(denied_claims) AS denied_claims"),
                percent("sum(denied_claims)", "sum(total_claims)").alias(
                    "denial_rate_pct"
                ),
                money_total("sum(total_denied_billed)").alias("total_denied_billed"),
            )
        )
        warehouse.replace(LIVE_DENIAL_RATE, report_df)

    value_cols = ["payer_id", "is_denied", "billed_amount"]
    order_cols = unix_micros("changed_at"), col("record_id")
    revisions_df = stream_revisions(
        cleaning.claim_versions(feed_df), "claim_id", *order_cols, value_cols
    )
    return StreamingJob("denial_rate", warehouse, revisions_df, process_batch)


def quality_windows(feed_df: DataFrame, warehouse: Warehouse) -> StreamingJob:
    """Maintain `daily_quality`: counts and billed totals by UTC day and outcome (accepted or first failed rule)."""
    outcomes_df = cleaning.standardize(feed_df).select(
        "record_id",
        utc_date("changed_at").alias("change_date"),
        coalesce(first_match(cleaning.VALIDITY_RULES), lit("Accepted")).alias(
            "outcome"
        ),
        "billed_amount",
    )
    grouped = dedup_stream_by_id(outcomes_df, "record_id").groupBy(
        "change_date", "outcome"
    )
    counts_df = grouped.agg(
        expr("count(*) AS record_count"),
        money_total("sum(billed_amount)").alias("total_billed"),
    )
    return StreamingJob(
        "quality_windows",
        warehouse,
        counts_df,
        partial(warehouse.replace, DAILY_QUALITY),
        "complete",
    )


def denial_alerts(
    feed_df: DataFrame,
    warehouse: Warehouse,
    history: Star,
    window_weeks: int = 4,
    baseline_multiplier: Fraction = Fraction(3, 2),
    min_decisions: int = MIN_CLAIMS,
) -> StreamingJob:
    """Maintain `denial_alerts`: compare each payer with its baseline over sliding windows that start every Monday.

    A window is flagged when it has at least `min_decisions` decisions and its denial rate exceeds
    `baseline_multiplier` times the payer's rate among the decided claims in `history`. Baselines are computed once,
    when the job is created.
    """
    totals_df = history.where(IS_DECIDED).totals(["payer_id"], ["claims", "paid"])
    history_df = totals_df.selectExpr(
        "payer_id", "claims AS past_decisions", "claims - paid AS past_denials"
    )
    baselines_df = materialize_summary(history_df, "denial-baselines")

    decisions_df = cleaning.clean_records(feed_df).where(
        f"{IS_DECIDED} AND payer_id IS NOT NULL"
    )
    deduped_df = dedup_stream_by_id(
        decisions_df.select("record_id", "changed_at", "payer_id", "is_denied"),
        "record_id",
    )
    window = F.window("changed_at", f"{window_weeks} weeks", "1 week", MONDAY_OFFSET)
    counts_df = deduped_df.groupBy("payer_id", window).agg(
        expr("count(*) AS decisions"), expr("sum(is_denied) AS denials")
    )

    def process_batch(batch_df: DataFrame) -> None:
        numerator, denominator = baseline_multiplier.as_integer_ratio()
        is_elevated = rate_exceeds(
            "denials",
            "decisions",
            f"{numerator} * past_denials",
            f"{denominator} * past_decisions",
        )
        alerts_df = batch_df.join(baselines_df, "payer_id", "left").select(
            "payer_id",
            utc_date("window.start").alias("window_start"),
            "decisions",
            "denials",
            fraction("past_denials", "past_decisions").alias("baseline_rate"),
            coalesce(
                (col("decisions") >= min_decisions) & is_elevated, lit(False)
            ).alias("is_alert"),
        )
        warehouse.replace(DENIAL_ALERTS, alerts_df)

    return StreamingJob(
        "denial_alerts", warehouse, counts_df, process_batch, "complete"
    )

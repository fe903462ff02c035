"""Jobs that compute each measure at its dashboard grain. Use `evaluate_measures` for any other grain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimstar.model.measures import (
    CORE_MEASURES,
    MEASURES,
    Measures,
    evaluate,
    evaluate_levels,
)
from claimstar.model.star import Slicers, Star
from claimstar.plans.dashboard import period_trend

REPORTING_YEAR: Slicers = {"year": [2021]}

# Adjudicated claims in the reporting year that were not denied, or were denied for a reason the billing office can avoid.
AVOIDABLE_DENIALS: Slicers = {
    **REPORTING_YEAR,
    "denial_category": ["Not Denied", "Billing Error", "Approval Missing"],
    "claim_status": ["Paid", "Denied"],
}


def evaluate_measures(
    spark: SparkSession,
    folder: str,
    measures: Measures = tuple(MEASURES),
    by: Sequence[str] = ("year", "quarter", "payer_type", "specialty", "category"),
    slicers: Slicers = AVOIDABLE_DENIALS,
) -> DataFrame:
    """Evaluate measures for the given grouping and slicers. Defaults to all 13 measures across all five dimensions."""
    return _evaluate(spark, folder, measures, by, slicers)


def sliced_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the core measures by payer and status with all four slicers applied."""
    slicers = {**AVOIDABLE_DENIALS, "payer_type": ["Private", "Public Assistance"]}
    return _evaluate(
        spark, folder, CORE_MEASURES, ["payer_name", "claim_status"], slicers
    )


def total_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Count claims by service month."""
    return _evaluate(spark, folder, ["total_claims"], ["year", "month"])


def denied_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Count denied claims by payer and denial code."""
    return _evaluate(spark, folder, ["denied_claims"], ["payer_name", "denial_code"])


def denial_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the denial rate by department and payer type, as an unrounded fraction."""
    return _evaluate(spark, folder, ["denial_rate"], ["department", "payer_type"])


def paid_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and paid claims by payer with the status slicer set to Denied. The paid count ignores that slicer."""
    slicers = {"claim_status": ["Denied"]}
    return _evaluate(
        spark, folder, ["total_claims", "paid_claims"], ["payer_name"], slicers
    )


def pending_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Count pending claims by payer and year."""
    return _evaluate(spark, folder, ["pending_claims"], ["payer_name", "year"])


def total_billed(spark: SparkSession, folder: str) -> DataFrame:
    """Sum billed amounts by procedure category and year."""
    return _evaluate(spark, folder, ["total_billed"], ["category", "year"])


def total_denied_billed(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the billed amounts of denied claims by specialty and denial category."""
    return _evaluate(
        spark, folder, ["total_denied_billed"], ["specialty", "denial_category"]
    )


def total_paid(spark: SparkSession, folder: str) -> DataFrame:
    """Sum paid amounts by payer type and status, since claims not marked Paid can also have payments."""
    return _evaluate(spark, folder, ["total_paid"], ["payer_type", "claim_status"])


def avg_days_to_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average days from submission to payment for each payer."""
    return _evaluate(spark, folder, ["avg_days_to_payment"], ["payer_name"])


def denial_rate_mom_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each payer's monthly denial rate, prior-month rate and month-over-month change for the reporting year."""
    measures = ["total_claims", "denial_rate", "prior_rate", "mom_change"]
    return _evaluate(
        spark, folder, measures, ["payer_name", "year", "month"], REPORTING_YEAR
    )


def denial_rate_prior_period(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each payer type's denial rate by day, quarter and year with the same period shifted back one month."""
    return period_trend(
        Star.from_folder(spark, folder), ["payer_type"], ["day", "quarter", "year"]
    )


def share_of_denied_dollars(spark: SparkSession, folder: str) -> DataFrame:
    """Compute three categories' shares of each payer's denied amount. The denominator ignores the category slicer."""
    measures = [
        "total_denied_billed",
        "all_reasons_denied_billed",
        "share_of_denied_dollars",
    ]
    slicers = {
        **REPORTING_YEAR,
        "denial_category": ["Approval Missing", "Clinical Basis", "Billing Error"],
    }
    return _evaluate(
        spark, folder, measures, ["payer_name", "denial_category"], slicers
    )


def provider_rate_min_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Compute provider denial rates by year and overall, returning null for rates based on fewer than 50 claims."""
    measures = ["total_claims", "denied_claims", "rate_min_volume"]
    levels = [["provider_name", "year"], ["provider_name"]]
    return evaluate_levels(Star.from_folder(spark, folder), measures, levels).drop(
        "level"
    )


def _evaluate(
    spark: SparkSession,
    folder: str,
    measures: Measures,
    by: Sequence[str],
    slicers: Slicers | None = None,
) -> DataFrame:
    return evaluate(Star.from_folder(spark, folder), measures, by, slicers)

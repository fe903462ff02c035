"""Analytics jobs on loaded claims: denial priorities, adjusted comparisons, trends, rebills and estimates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimstar.model.star import Star
from claimstar.plans import (
    comparisons,
    priorities,
    rebills,
    receivables,
    sketches,
    trends,
)
from claimstar.schema import CLAIM_DECISIONS, CLAIM_FEED, CLAIM_RESENDS, FACT_CLAIMS
from claimstar.sources.tables import read_table

# Reporting cut-off date.
AS_OF = date(2021, 12, 31)


def denial_priority_list(spark: SparkSession, folder: str) -> DataFrame:
    """Rank payer and denial code pairs by denied dollars and by frequency, to show what to fix first."""
    return priorities.denial_priority_list(Star.from_folder(spark, folder))


def scrub_rule_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find payer and procedure pairs for pre-submission checks, with the most frequent denial code for each."""
    return priorities.scrub_rule_candidates(Star.from_folder(spark, folder))


def late_filing_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each payer's denial rate and denied dollars, bucketed by days from service to submission."""
    return priorities.late_filing_impact(Star.from_folder(spark, folder))


def denial_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Drill down from each payer, selecting the segment with the most denied dollars at each level."""
    return priorities.drill_down(Star.from_folder(spark, folder))


def approx_denial_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Find provider, payer and denial code combinations that account for at least 0.1% of all denials."""
    return priorities.denial_hotspots(Star.from_folder(spark, folder))


def payer_excess_denials(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each payer's observed and expected denials, adjusting for procedure mix."""
    return comparisons.payer_excess_denials(Star.from_folder(spark, folder))


def provider_peer_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each provider's denial rate with specialty peers, using a z-score to account for claim volume."""
    return comparisons.provider_peer_outliers(Star.from_folder(spark, folder))


def adjusted_denial_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate payer, procedure and provider effects on the denial rate, adjusting each for the other two."""
    return comparisons.adjusted_denial_factors(Star.from_folder(spark, folder))


def rolling_denial_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each payer's rolling 30-day denial rate by service date."""
    return trends.rolling_denial_rate(Star.from_folder(spark, folder))


def denial_rate_change_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose the month-over-month change in denial rate into rate and mix effects per payer."""
    return trends.decompose_denial_rate_change(Star.from_folder(spark, folder))


def claim_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute counts and durations of status transitions in the claim feed, such as overturned denials."""
    versions_df = read_table(spark, folder, CLAIM_FEED).unionByName(
        read_table(spark, folder, CLAIM_RESENDS)
    )
    return trends.status_transitions(versions_df)


def pending_claims_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate pending claims and their outstanding billed dollars by payer and aging bucket."""
    return receivables.pending_claims_aging(Star.from_folder(spark, folder))


def receivables_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each payer's monthly receivables roll-forward and days outstanding."""
    decisions_df = read_table(spark, folder, CLAIM_DECISIONS)
    return receivables.monthly_balance(
        Star.from_folder(spark, folder), decisions_df, AS_OF
    )


def denial_development(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative denials per service-month cohort, so cohorts can be compared at the same age."""
    decisions_df = read_table(spark, folder, CLAIM_DECISIONS)
    return receivables.denial_development(
        Star.from_folder(spark, folder), decisions_df, AS_OF
    )


def revenue_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each payer's billed dollars into denials, open claims, discounts, unpaid and collected amounts."""
    return receivables.revenue_waterfall(Star.from_folder(spark, folder))


def underpaid_claims(spark: SparkSession, folder: str) -> DataFrame:
    """List claims paid well below the expected amount for their payer and procedure."""
    return receivables.underpaid_claims(Star.from_folder(spark, folder))


def denial_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Match denied claims to paid rebills, to distinguish lost revenue from delayed revenue."""
    return rebills.denial_recovery(read_table(spark, folder, FACT_CLAIMS))


def rebill_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster claims that bill the same visit under different ids, including transitive matches."""
    return rebills.rebill_clusters(read_table(spark, folder, FACT_CLAIMS))


def approx_denied_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of billed patients and patients with a denial, by payer and month, with totals."""
    return sketches.approx_patient_counts(read_table(spark, folder, FACT_CLAIMS))


def approx_payment_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail percentiles of payment delays and denied amounts per payer."""
    return sketches.payment_percentiles(read_table(spark, folder, FACT_CLAIMS))

"""Denial report jobs over `fact_claims` and its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimstar.model.star import Star
from claimstar.plans import reports
from claimstar.sources.warehouse import Warehouse


def denial_rate_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Rank payers by denial rate."""
    return reports.denial_rate_by_payer(Star.from_folder(spark, folder))


def denial_reasons_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Count denials by payer and denial code, with each code's percentage of the payer's denials."""
    return reports.denial_reasons_by_payer(Star.from_folder(spark, folder))


def denied_dollars_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate denied dollars by denial category: sum, average per claim and percentage of the total."""
    return reports.denied_dollars_by_category(Star.from_folder(spark, folder))


def denial_rate_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the denial rate trend by month of service."""
    return reports.denial_rate_monthly(Star.from_folder(spark, folder))


def denial_rate_by_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the providers with at least 50 claims by denial rate."""
    return reports.denial_rate_by_provider(Star.from_folder(spark, folder))


def denial_rate_by_procedure(spark: SparkSession, folder: str) -> DataFrame:
    """Rank every billed procedure by denial rate."""
    return reports.denial_rate_by_procedure(Star.from_folder(spark, folder))


def payment_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket paid claims by days from submission to payment, with the total paid per bucket."""
    return reports.payment_aging(Star.from_folder(spark, folder))


def top_denial_category_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payer's most frequent denial category, including ties."""
    return reports.top_denial_category_by_payer(Star.from_folder(spark, folder))


def claim_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of claims by status: Paid, Denied, Pending and Voided."""
    return reports.claim_status_mix(Star.from_folder(spark, folder))


def publish_reports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the eight denial reports as tables in one commit, and return each report's row and claim counts."""
    warehouse = Warehouse(spark, output)
    reports.publish(Star.from_folder(spark, folder), warehouse)
    return reports.published_summary(warehouse)

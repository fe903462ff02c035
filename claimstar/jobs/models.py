"""Jobs that train and apply models on the loaded claims. Each also outputs its evaluation metrics or results."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from claimstar.learning import denials, forecast, payment_delay, segments
from claimstar.model.star import Star
from claimstar.schema import CLAIM_DECISIONS
from claimstar.sources.tables import read_table
from claimstar.sources.warehouse import Warehouse

# Train/test split: models are trained on data before this date and evaluated on the rest.
CUTOFF = date(2021, 7, 1)


def denial_risk_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a denial risk model and score newer claims, so high-risk claims can be reviewed before submission."""
    warehouse = Warehouse(spark, output)
    denials.model_denial_risk(Star.from_folder(spark, folder), warehouse, CUTOFF)
    return warehouse.read(denials.RISK_SCORES).select(
        "claim_id", "denial_risk", "dollars_at_risk"
    )


def denial_category_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a denial category classifier and predict categories for held-out denials and those missing a code."""
    warehouse = Warehouse(spark, output)
    denials.model_denial_category(Star.from_folder(spark, folder), warehouse, CUTOFF)
    return warehouse.read(denials.CATEGORY_PREDICTIONS)


def payment_delay_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a payment delay model and predict the delay for newer paid claims and all pending claims."""
    warehouse = Warehouse(spark, output)
    payment_delay.model_payment_delay(
        Star.from_folder(spark, folder), warehouse, CUTOFF
    )
    return warehouse.read(payment_delay.DELAY_PREDICTIONS)


def provider_denial_segments(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster providers by their distribution of denial reasons, so remediation can be targeted per segment."""
    warehouse = Warehouse(spark, output)
    segments.segment_providers(Star.from_folder(spark, folder), warehouse)
    return warehouse.read(segments.PROVIDER_SEGMENTS)


def denied_dollars_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each payer's denial rate and denied dollars for the next three months of service."""
    return forecast.forecast_denials(Star.from_folder(spark, folder))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the forecast as of the cutoff date against actuals to measure its accuracy."""
    decisions_df = read_table(spark, folder, CLAIM_DECISIONS)
    return forecast.backtest(
        Star.from_folder(spark, folder),
        decisions_df,
        through=CUTOFF - timedelta(days=1),
    )

"""Jobs that build the dashboard datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimstar.jobs.measures import REPORTING_YEAR
from claimstar.model.star import Star
from claimstar.plans import dashboard
from claimstar.sources.warehouse import Warehouse

CLAIM_ATTRIBUTES = (
    *("payer_name", "payer_type"),
    *("provider_name", "specialty", "department"),
    *("description", "category"),
    *("denial_category", "denial_description"),
    *("year", "quarter", "month", "month_name", "day", "weekday_name", "is_weekend"),
)


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join claims to all five dimensions so they can be grouped or filtered by any attribute."""
    return Star.from_folder(spark, folder).claims(CLAIM_ATTRIBUTES)


def refresh_measure_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Import the six star schema tables into the dashboard model, validate them, and compute core measures by payer."""
    model = Warehouse(spark, output)
    dashboard.refresh_model(Star.from_folder(spark, folder), model)
    return model.read(dashboard.PAYER_MEASURES)


def slicer_cube(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Precompute a cube of measures over the dashboard's four slicers, including all subtotals."""
    cube_df = dashboard.slicer_cube(Star.from_folder(spark, folder))
    return Warehouse(spark, output).replace(dashboard.SLICER_CUBE, cube_df)


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the executive page for the reporting year: KPIs, the monthly trend and the denial rate by payer."""
    return dashboard.executive_summary(Star.from_folder(spark, folder), REPORTING_YEAR)


def root_cause_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the root-cause page: denial counts and amounts by payer and category, flagging top categories per payer."""
    return dashboard.root_cause_summary(Star.from_folder(spark, folder))


def provider_procedure_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Build the detail page for commercial payers in the reporting year: providers, procedures and payment aging."""
    slicers = {**REPORTING_YEAR, "payer_type": ["Private", "Employer Trust"]}
    return dashboard.provider_procedure_detail(Star.from_folder(spark, folder), slicers)

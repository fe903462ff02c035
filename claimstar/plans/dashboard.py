"""Tables for the denial dashboard: its data model, its three pages and a cube for its slicers."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, get, lit

from claimstar.model.calendar import find_missing_days
from claimstar.model.measures import CORE_MEASURES, evaluate_levels
from claimstar.model.star import Slicers, Star
from claimstar.operators.joins import union_all
from claimstar.plans import reports
from claimstar.plans.audits import duplicate_key_report
from claimstar.plans.facts import ConstraintError, copy_star
from claimstar.schema import DIM_DATE, DIMENSIONS, MIN_CLAIMS
from claimstar.session import run_concurrently
from claimstar.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

SLICER_ATTRIBUTES = ("year", "payer_type", "denial_category", "claim_status")

PAYER_MEASURES = "payer_measures"
CALENDAR_GAPS = "calendar_gaps"
SLICER_CUBE = "slicer_cube"

# Maps each trend grain to the calendar attribute that holds the period start date.
PERIOD_GRAINS = {
    "day": "date_key",
    "month": "month_start",
    "quarter": "quarter_start",
    "year": "year_start",
}


def refresh_model(star: Star, model: Warehouse) -> None:
    """Import the six star schema tables into the dashboard model and compute the core measures per payer and in total.

    Duplicate dimension keys would fan out claims in joins, so they fail the refresh and the previous model is kept.
    Missing calendar days would distort period comparisons; they are logged and recorded in the model's commit.
    """
    duplicate_keys = duplicate_key_report(
        (dim.name, star.members(dim), dim.key) for dim in DIMENSIONS
    )
    gaps = find_missing_days(star.members(DIM_DATE)).selectExpr(
        "count(*) AS days",
        "string(min(date_key)) AS first",
        "string(max(date_key)) AS last",
    )
    examples, gap_stats = run_concurrently(
        model.spark, [partial(duplicate_keys.take, 5), gaps.first]
    )
    if examples:
        raise ConstraintError(
            f"relationships are not one-to-many, for example: {[tuple(row) for row in examples]}"
        )
    if gap_stats.days:
        logger.warning("the calendar lacks %d days between %s and %s", *gap_stats)

    with model.transaction():
        copy_star(star, model)
        measures = evaluate_levels(
            Star(model.read), CORE_MEASURES, [["payer_name"], []]
        )
        model.replace(PAYER_MEASURES, measures.drop("level"))
        model.set_mark(CALENDAR_GAPS, gap_stats.asDict())


def slicer_cube(star: Star, attributes: Sequence[str] = SLICER_ATTRIBUTES) -> DataFrame:
    """Compute the measures for every combination of slicer values, where null means all values of a slicer."""
    grouping_sets = [
        subset
        for size in range(len(attributes), -1, -1)
        for subset in combinations(attributes, size)
    ]
    measures = [*CORE_MEASURES, "share_of_denied_dollars", "rate_min_volume"]
    return evaluate_levels(star, measures, grouping_sets).drop("level")


def period_trend(
    star: Star, by: Sequence[str], grains: Sequence[str], slicers: Slicers | None = None
) -> DataFrame:
    """Compute the denial rate per period at each grain, along with the rate for the same days one month earlier."""
    start_columns = [PERIOD_GRAINS[grain] for grain in grains]
    measures = ["total_claims", "denial_rate", "prior_claims", "prior_rate"]
    periods = evaluate_levels(
        star, measures, [[*by, column] for column in start_columns], slicers
    )
    grain = get(lit(list(grains)), "level")
    return periods.select(
        *by,
        grain.alias("grain"),
        coalesce(*start_columns).alias("period_start"),
        *measures,
    )


def executive_summary(star: Star, slicers: Slicers | None = None) -> DataFrame:
    """Build the first page: KPIs, the monthly trend and the payer breakdown, identified by `section`."""
    sections = {"kpi": [], "month": ["year", "month"], "payer": ["payer_name"]}
    measures = ["total_claims", "denial_rate", "total_denied_billed"]
    page = evaluate_levels(star, measures, list(sections.values()), slicers)
    return page.withColumn(
        "level", get(lit(list(sections)), "level")
    ).withColumnRenamed("level", "section")


def root_cause_summary(star: Star, slicers: Slicers | None = None) -> DataFrame:
    """Build the second page: denials by payer and category, flagging each payer's top category by count and amount."""
    return reports.denials_by(
        star.sliced(slicers or {}), ["payer_name", "denial_category"]
    ).selectExpr(
        "*",
        "denial_count = max(denial_count) OVER (PARTITION BY payer_name) AS is_top_by_count",
        "total_denied_billed = max(total_denied_billed) OVER (PARTITION BY payer_name) AS is_top_by_dollars",
    )


def provider_procedure_detail(star: Star, slicers: Slicers | None = None) -> DataFrame:
    """Build the third page: provider and procedure denial rates and payment aging, from a single scan of the claims."""
    aggregates = reports.ReportAggregates.scan(
        star.sliced(slicers or {}), ["provider", "procedure", "payment_delay"]
    )

    def build_rate_section(
        section: str, label_column: str, detail_column: str, min_claims: int = 0
    ) -> DataFrame:
        return reports.denial_rate_by(
            aggregates.at(section), [label_column, detail_column], min_claims
        ).selectExpr(
            f"'{section}' AS section",
            f"{label_column} AS label",
            f"{detail_column} AS detail",
            "total_claims AS claim_count",
            "denied_claims",
            "denial_rate_pct",
        )

    aging = reports.payment_aging(aggregates.at("payment_delay")).selectExpr(
        "'aging' AS section",
        "payment_aging_bucket AS label",
        "claim_count",
        "total_paid",
    )
    providers = build_rate_section("provider", "provider_name", "specialty", MIN_CLAIMS)
    return union_all(
        [providers, build_rate_section("procedure", "cpt_code", "description"), aging]
    )

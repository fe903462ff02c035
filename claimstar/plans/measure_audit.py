"""Reconcile the dashboard measures against the independently computed published reports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from claimstar.model.measures import evaluate
from claimstar.model.star import Star
from claimstar.operators.joins import union_all
from claimstar.plans import reports
from claimstar.sources.tables import create_arrow_dataframe
from claimstar.sources.warehouse import Warehouse

MATCHES = "measure_matches"
MISMATCHES = "measure_mismatches"


@dataclass(frozen=True)
class MeasureCheck:
    """A measure and the report column it must match at a given grain."""

    by: tuple[str, ...]
    measure: str
    column: str

    @property
    def agreement(self) -> str:
        """SQL predicate that is true when the measure matches the reported value.

        Reports round rates to percentages with two decimals, so the tolerance is 0.005 plus floating-point error.
        """
        if self.column == "denial_rate_pct":
            return "abs(100 * measured - reported) <= 0.005 + 1e-13"
        return "measured = reported"

    @property
    def absence(self) -> str:
        """SQL predicate that the measure must satisfy when its group is omitted from the report."""
        return (
            "measured IS NULL"
            if self.column == "denial_rate_pct"
            else "coalesce(measured, 0) = 0"
        )


CHECKS = {
    "denial_rate_by_payer": MeasureCheck(
        ("payer_name", "payer_type"), "denial_rate", "denial_rate_pct"
    ),
    "denial_rate_monthly": MeasureCheck(
        ("year", "month", "month_name"), "denial_rate", "denial_rate_pct"
    ),
    "denial_rate_by_provider": MeasureCheck(
        ("provider_name", "specialty"), "rate_min_volume", "denial_rate_pct"
    ),
    "denial_reasons_by_payer": MeasureCheck(
        ("payer_name", "denial_code", "denial_category"),
        "denied_claims",
        "denial_count",
    ),
    "denied_dollars_by_category": MeasureCheck(
        ("denial_category",), "total_denied_billed", "total_billed_denied"
    ),
    "payment_aging": MeasureCheck((), "paid_claims", "claim_count"),
}


def reconcile_measures(
    star: Star, warehouse: Warehouse, published: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Compare measures with reports by group and return the group and mismatch counts for each check.

    Mismatched groups are written to `measure_mismatches` with both values, and the rest to `measure_matches`. Reports
    are computed from `star` unless their tables are provided in `published`.
    """
    published = published or {
        name: reports.PUBLISHED_REPORTS[name].report(star) for name in CHECKS
    }
    compared = union_all(
        _compare_with_report(star, name, check, published[name])
        for name, check in CHECKS.items()
    )
    route = when(col("agrees"), MATCHES).otherwise(MISMATCHES)
    written = warehouse.write_routed(
        compared, route, replace=dict.fromkeys([MATCHES, MISMATCHES], compared.columns)
    )

    check_names = create_arrow_dataframe(
        warehouse.spark, [(name,) for name in CHECKS], "check_name string"
    )
    grouped = union_all([check_names, *written.values()]).groupBy("check_name")
    return grouped.agg(
        expr("count(report_value) AS groups_compared"),
        expr("count_if(NOT agrees) AS mismatches"),
    )


def _compare_with_report(
    star: Star, name: str, check: MeasureCheck, report: DataFrame
) -> DataFrame:
    group_expr = f"to_json(struct({', '.join(check.by)})) AS group"
    measured = evaluate(star, [check.measure], check.by).selectExpr(
        group_expr, f"{check.measure} AS measured"
    )
    value_expr = check.column if check.by else f"coalesce(sum({check.column}), 0)"
    return measured.join(
        report.selectExpr(group_expr, f"{value_expr} AS reported"), "group", "full"
    ).selectExpr(
        f"'{name}' AS check_name",
        "group",
        "string(measured) AS measure_value",
        "string(reported) AS report_value",
        f"if(reported IS NULL, {check.absence}, coalesce({check.agreement}, false)) AS agrees",
    )

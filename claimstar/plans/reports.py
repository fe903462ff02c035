"""Reports on denial rates, denial reasons, denied amounts and payment aging.

Rate denominators include claims of every status. Reports group by name rather than ID, so entities with the same name
are merged. Windows run only on aggregated rows, at most one per payer and denial code. Ties are broken by the grouping
columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, grouping, when

from claimstar.functions.dates import (
    AGING_BOUNDS,
    aging_bucket_index,
    aging_bucket_label,
)
from claimstar.functions.numbers import money_total, percent, rounded_quotient
from claimstar.model.star import DAYS_TO_PAYMENT, IS_PAID, TOTALS, Star
from claimstar.operators.joins import union_all
from claimstar.schema import MIN_CLAIMS
from claimstar.sources.scratch import release_materialized, materialize
from claimstar.sources.warehouse import Warehouse

# The fact table grouping sets from which all reports can be derived.
GRAINS = {
    "payer_and_code": ("payer_id", "denial_code", "is_denied"),
    "provider": ("provider_id",),
    "procedure": ("cpt_code",),
    "day": ("service_date",),
    "payment_delay": ("claim_status", DAYS_TO_PAYMENT),
}


@dataclass(frozen=True)
class ReportAggregates:
    """Claims pre-aggregated at several `GRAINS` in one scan, so reports do not rescan the fact table.

    Grouping uses only the fact table's own keys, so a claim unmatched in one dimension still counts at other grains.
    """

    star: Star
    cells: DataFrame

    @classmethod
    def scan(
        cls, star: Star, grains: Sequence[str] = tuple(GRAINS)
    ) -> ReportAggregates:
        claims = star.claims([DAYS_TO_PAYMENT])
        grouped = claims.groupingSets(
            [GRAINS[name] for name in grains],
            *(key for name in grains for key in GRAINS[name]),
        )
        grain = coalesce(
            *(when(grouping(GRAINS[name][0]) == 0, name) for name in grains)
        ).alias("grain")
        totals = (
            expr(f"sum({TOTALS[name]}) AS {name}")
            for name in ("claims", "denials", "billed", "payments")
        )
        return cls(star, materialize(grouped.agg(grain, *totals), "report-sums"))

    def at(self, grain: str) -> Star:
        """Return a pre-aggregated star that supports totals by any attribute derived from the grain's keys."""
        return self.star.with_fact(
            self.cells.where(col("grain") == grain), is_summed=True
        )


def denial_rate_by(star: Star, by: Sequence[str], min_claims: int = 0) -> DataFrame:
    """Return claim count, denial count and denial percentage for groups with at least `min_claims` claims, unsorted."""
    totals = star.totals(by, ["claims", "denials"]).where(f"claims >= {min_claims:d}")
    renamed = totals.withColumnsRenamed(
        {"claims": "total_claims", "denials": "denied_claims"}
    )
    return renamed.withColumn(
        "denial_rate_pct", percent("denied_claims", "total_claims")
    )


def denials_by(star: Star, by: Sequence[str]) -> DataFrame:
    """Return `denial_count` and `total_denied_billed` for each group with at least one denial."""
    totals = star.where("is_denied = 1").totals(by, ["claims", "billed"])
    return totals.select(
        *by,
        expr("claims AS denial_count"),
        money_total("billed").alias("total_denied_billed"),
    )


def _rank_by_denial_rate(
    star: Star, by: Sequence[str], min_claims: int = 0
) -> DataFrame:
    return denial_rate_by(star, by, min_claims).orderBy(desc("denial_rate_pct"), *by)


def denial_rate_by_payer(star: Star) -> DataFrame:
    """Return the denial rate per payer, highest first."""
    return _rank_by_denial_rate(star, ["payer_name", "payer_type"])


def denial_rate_by_provider(star: Star, min_claims: int = MIN_CLAIMS) -> DataFrame:
    """Return the denial rate per provider, highest first, excluding those with too few claims for a reliable rate."""
    return _rank_by_denial_rate(star, ["provider_name", "specialty"], min_claims)


def denial_rate_by_procedure(star: Star) -> DataFrame:
    """Return the denial rate for every billed procedure, highest first."""
    return _rank_by_denial_rate(star, ["cpt_code", "description", "category"])


def denial_rate_monthly(star: Star) -> DataFrame:
    """Return the denial rate per service month, in chronological order."""
    month_columns = ["year", "month", "month_name"]
    return denial_rate_by(star, month_columns).orderBy(*month_columns)


def denial_reasons_by_payer(star: Star) -> DataFrame:
    """Count denials by payer and denial code, with each code's share of the payer's denials."""
    by = ["payer_name", "denial_code", "denial_category"]
    share = percent("denial_count", "sum(denial_count) OVER (PARTITION BY payer_name)")
    shares = denials_by(star, by).select(
        *by, "denial_count", share.alias("pct_of_payers_denials")
    )
    return shares.orderBy("payer_name", desc("denial_count"), "denial_code")


def denied_dollars_by_category(star: Star) -> DataFrame:
    """Return each denial category's denied amount, average per claim and share of the total, largest amount first."""
    totals = denials_by(star, ["denial_category"]).withColumn(
        "overall", expr("sum(total_denied_billed) OVER ()")
    )
    return totals.select(
        "denial_category",
        "denial_count",
        col("total_denied_billed").alias("total_billed_denied"),
        rounded_quotient("total_denied_billed", "denial_count", precision=10).alias(
            "avg_billed_per_denial"
        ),
        percent("total_denied_billed", "overall").alias("pct_of_total_denied_dollars"),
    ).orderBy(desc("total_billed_denied"), "denial_category")


def top_denial_category_by_payer(star: Star) -> DataFrame:
    """Return each payer's most frequent denial category, including ties, highest count first."""
    counts = denials_by(star, ["payer_name", "denial_category"])
    ranked = counts.withColumn(
        "place",
        expr("rank() OVER (PARTITION BY payer_name ORDER BY denial_count DESC)"),
    )
    top = ranked.where("place = 1").selectExpr(
        "payer_name", "denial_category AS top_denial_category", "denial_count"
    )
    return top.orderBy(desc("denial_count"), "payer_name", "top_denial_category")


def payment_aging(star: Star, bounds: Sequence[int] = AGING_BOUNDS) -> DataFrame:
    """Bucket paid claims by days from submission to payment. Claims with no payment date go in the oldest bucket."""
    delays = star.where(IS_PAID).totals([DAYS_TO_PAYMENT], ["claims", "payments"])
    buckets = delays.groupBy(
        aging_bucket_index(col(DAYS_TO_PAYMENT), bounds).alias("bucket")
    )
    totals = buckets.agg(
        expr("sum(claims) AS claim_count"),
        money_total("sum(payments)").alias("total_paid"),
    )
    return totals.orderBy("bucket").select(
        aging_bucket_label("bucket", bounds).alias("payment_aging_bucket"),
        "claim_count",
        "total_paid",
    )


def claim_status_mix(star: Star) -> DataFrame:
    """Return the distribution of claims by status, most frequent first."""
    counts = star.totals(["claim_status"], ["claims"]).withColumn(
        "overall", expr("sum(claims) OVER ()")
    )
    shares = counts.select(
        "claim_status",
        expr("claims AS claim_count"),
        percent("claims", "overall").alias("pct_of_claims"),
    )
    return shares.orderBy(desc("claim_count"), "claim_status")


class ReportSpec(NamedTuple):
    """A report function, the aggregation grain it is built from, and the name of its claim count column."""

    report: Callable[[Star], DataFrame]
    grain: str
    claims: str


PUBLISHED_REPORTS: Mapping[str, ReportSpec] = {
    "denial_rate_by_payer": ReportSpec(
        denial_rate_by_payer, "payer_and_code", "total_claims"
    ),
    "denial_reasons_by_payer": ReportSpec(
        denial_reasons_by_payer, "payer_and_code", "denial_count"
    ),
    "denied_dollars_by_category": ReportSpec(
        denied_dollars_by_category, "payer_and_code", "denial_count"
    ),
    "denial_rate_monthly": ReportSpec(denial_rate_monthly, "day", "total_claims"),
    "denial_rate_by_provider": ReportSpec(
        denial_rate_by_provider, "provider", "total_claims"
    ),
    "denial_rate_by_procedure": ReportSpec(
        denial_rate_by_procedure, "procedure", "total_claims"
    ),
    "payment_aging": ReportSpec(payment_aging, "payment_delay", "claim_count"),
    "top_denial_category_by_payer": ReportSpec(
        top_denial_category_by_payer, "payer_and_code", "denial_count"
    ),
}


def publish(star: Star, warehouse: Warehouse) -> None:
    """Overwrite the eight report tables from one fact table scan, committing atomically so readers never mix runs."""
    aggregates = ReportAggregates.scan(star)
    warehouse.replace_all(
        {
            name: spec.report(aggregates.at(spec.grain))
            for name, spec in PUBLISHED_REPORTS.items()
        }
    )
    release_materialized(aggregates.cells)


def published_summary(warehouse: Warehouse) -> DataFrame:
    """Return the row count and number of claims covered for each published report."""
    return union_all(
        warehouse.read(name).selectExpr(
            f"'{name}' AS report",
            "count(*) AS row_count",
            f"coalesce(sum({count_column}), 0) AS claims_covered",
        )
        for name, (*_, count_column) in PUBLISHED_REPORTS.items()
    )

"""Denial concentration analyses for prioritizing remediation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    datediff,
    desc,
    expr,
    get,
    lit,
    pmod,
    xxhash64,
)

from claimstar.functions.dates import (
    FILING_BOUNDS,
    aging_bucket_index,
    aging_bucket_label,
)
from claimstar.functions.numbers import fraction, money_total, percent, rate_exceeds
from claimstar.model.star import TOTALS, Star
from claimstar.operators.dedup import first_per_key
from claimstar.operators.joins import lookup_join, union_all
from claimstar.plans.reports import denials_by
from claimstar.schema import DIMENSIONS, MIN_CLAIMS
from claimstar.sources.scratch import materialize, materialize_summary

DRILL_ATTRIBUTES = ("denial_category", "category", "specialty", "department")
HOTSPOT_COLUMNS = ("provider_id", "payer_id", "denial_code")


def denial_priority_list(star: Star) -> DataFrame:
    """Rank (payer, denial code) pairs by denied amount and by count, with the cumulative share of the denied amount.

    The unpartitioned windows run on aggregated data, with at most one row per payer and code.
    """
    amount_window = "OVER (ORDER BY total_denied_billed DESC)"
    cumulative_share = fraction(
        f"sum(total_denied_billed) {amount_window}", "sum(total_denied_billed) OVER ()"
    )
    ranked = denials_by(star, ["payer_name", "denial_code"]).select(
        "*",
        expr(f"bigint(rank() {amount_window}) AS dollar_rank"),
        expr("bigint(rank() OVER (ORDER BY denial_count DESC)) AS count_rank"),
        cumulative_share.alias("cumulative_share"),
    )
    return ranked.orderBy("dollar_rank", "payer_name", "denial_code")


def scrub_rule_candidates(star: Star, min_claims: int = MIN_CLAIMS) -> DataFrame:
    """Return the (payer, procedure) pairs that have denials, each with its most frequent denial code.

    A pair is a candidate for a pre-submission scrub rule if it has at least `min_claims` claims and its denial rate
    exceeds the overall rate.
    """
    code_totals = star.totals(
        ["payer_id", "cpt_code", "denial_code"], ["claims", "denials", "denied_billed"]
    )
    pairs = code_totals.groupBy("payer_id", "cpt_code").agg(
        expr("sum(claims) AS total_claims"),
        expr("sum(denials) AS denied_claims"),
        money_total("sum(denied_billed)").alias("total_denied_billed"),
        expr("min(struct(-denials, denial_code)).denial_code AS top_denial_code"),
        expr("max(denials) AS top_code_denials"),
    )
    is_high_rate = rate_exceeds(
        "denied_claims",
        "total_claims",
        "sum(denied_claims) OVER ()",
        "sum(total_claims) OVER ()",
    )
    return pairs.withColumn(
        "is_candidate", (col("total_claims") >= min_claims) & is_high_rate
    ).where("denied_claims > 0")


def late_filing_impact(star: Star, bounds: Sequence[int] = FILING_BOUNDS) -> DataFrame:
    """Compute each payer's denial rate and denied amount, bucketed by days from service to submission.

    This reveals the payer's effective timely filing limit.
    """
    lag_bucket = aging_bucket_index(
        datediff("submitted_date", "service_date"), bounds
    ).alias("band")
    bucket_totals = (
        star.claims()
        .groupBy("payer_id", lag_bucket)
        .agg(
            expr("count(*) AS total_claims"),
            expr(f"sum({TOTALS['denials']}) AS denied_claims"),
            money_total(f"sum({TOTALS['denied_billed']})").alias("total_denied_billed"),
        )
    )
    return bucket_totals.orderBy("payer_id", "band").select(
        "payer_id",
        aging_bucket_label("band", bounds).alias("filed_after"),
        "total_claims",
        "denied_claims",
        percent("denied_claims", "total_claims").alias("denial_rate_pct"),
        "total_denied_billed",
    )


def drill_down(star: Star, attributes: Sequence[str] = DRILL_ATTRIBUTES) -> DataFrame:
    """Greedily drill into each payer's denials, choosing the attribute value with the most denied dollars per level.

    Each attribute is used once. Only claims that match every dimension are included, regardless of `attributes`.
    The fact table is scanned once and the search runs on its aggregates. Ties are broken by attribute order, then by
    the smallest value.
    """
    aggregates = materialize(
        denials_by(star.matching(DIMENSIONS), ["payer_name", *attributes]),
        "denial-cells",
    )
    # `open` holds each row's attribute values by position. A value is nulled once its payer has used that attribute.
    remaining = aggregates.select(
        "payer_name",
        "denial_count",
        "total_denied_billed",
        array(*attributes).alias("open"),
    )
    levels = []
    for depth in range(1, len(attributes) + 1):
        candidates = remaining.select(
            "*", expr("posexplode(open) AS (position, attribute_value)")
        )
        grouped = candidates.where("attribute_value IS NOT NULL").groupBy(
            "payer_name", "position", "attribute_value"
        )
        totals = grouped.agg(
            expr("sum(denial_count) AS denials"),
            expr("-sum(total_denied_billed) AS minus_dollars"),
        )
        top_candidates = first_per_key(
            totals, ["payer_name"], ["minus_dollars", "position", "attribute_value"]
        )
        selected = materialize_summary(top_candidates, "drill-step")
        levels.append(selected.withColumn("depth", lit(depth)))

        matched = lookup_join(
            remaining, selected, ["payer_name"], key_source=aggregates
        ).where("open[position] = attribute_value")
        masked_values = expr(
            "transform(open, (value, index) -> if(index = position, NULL, value))"
        )
        remaining = matched.withColumn("open", masked_values).select(*remaining.columns)
    return union_all(levels).select(
        "payer_name",
        "depth",
        get(lit(list(attributes)), "position").alias("attribute"),
        "attribute_value",
        expr("denials AS denial_count"),
        money_total("-minus_dollars").alias("total_denied_billed"),
    )


def denial_hotspots(star: Star, inverse_support: int = 1000) -> DataFrame:
    """Find heavy hitters: (provider, payer, code) combinations with at least 1 / `inverse_support` of all denials.

    Counting every combination would shuffle roughly one row per denial, so the first pass counts hash buckets instead.
    A hotspot must fall in a bucket that also meets the threshold, and at most `inverse_support` buckets can. The second
    pass counts only the combinations in those buckets, giving an exact result without shuffling the long tail.
    """
    bucket = pmod(xxhash64(*HOTSPOT_COLUMNS), lit(32 * inverse_support)).alias("bucket")
    denials = star.where("is_denied = 1").claims().select(*HOTSPOT_COLUMNS, bucket)
    bucket_counts = (
        denials.groupBy("bucket")
        .count()
        .withColumn("all_denials", expr("sum(count) OVER ()"))
    )
    heavy_buckets = bucket_counts.where(
        col("count") * inverse_support >= col("all_denials")
    ).select("bucket", "all_denials")

    candidates = denials.join(broadcast(heavy_buckets), "bucket")
    counts = candidates.groupBy(*HOTSPOT_COLUMNS).agg(
        expr("count(*) AS denial_count"), expr("max(all_denials) AS all_denials")
    )
    hotspots = counts.where(col("denial_count") * inverse_support >= col("all_denials"))
    return hotspots.orderBy(desc("denial_count"), *HOTSPOT_COLUMNS)

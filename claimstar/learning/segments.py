"""Cluster providers by their distribution of denial reasons, so that remediation can be targeted by segment."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, expr, lit, map_from_arrays

from claimstar.functions.rules import quoted
from claimstar.learning.features import drop_summary
from claimstar.model.star import Star
from claimstar.operators.joins import lookup_join
from claimstar.schema import DIM_DENIAL_REASON, MIN_CLAIMS, NO_DENIAL_CODE
from claimstar.session import run_concurrently
from claimstar.sources.scratch import materialize
from claimstar.sources.warehouse import Warehouse

PROVIDER_SEGMENTS = "provider_segments"
SEGMENT_PROFILES = "segment_profiles"


def segment_providers(
    star: Star,
    warehouse: Warehouse,
    num_segments: int = 4,
    min_claims: int = MIN_CLAIMS,
    num_runs: int = 4,
) -> None:
    """Cluster providers by the share of their coded denials in each category, using the best of several k-means runs.

    Writes each provider's segment and distance from the centroid to `provider_segments`, and each segment's size and
    centroid to `segment_profiles`.
    """
    reasons = star.members(DIM_DENIAL_REASON).where(
        col("denial_code") != NO_DENIAL_CODE
    )
    categories = sorted(
        row.denial_category
        for row in reasons.select("denial_category").distinct().collect()
    )
    profiles = materialize(
        _build_provider_profiles(star, reasons, categories, min_claims),
        "provider-profiles",
    )
    assignments = _cluster_profiles(profiles, num_segments, num_runs)

    centroid = array(
        *(avg(col("profile")[index]) for index in range(len(categories)))
    ).cast("array<double>")
    segment_profiles = assignments.groupBy("segment").agg(
        expr("count(*) AS providers"),
        map_from_arrays(lit(categories).cast("array<string>"), centroid).alias(
            "mean_profile"
        ),
    )
    squared_diffs = (
        "zip_with(profile, map_values(mean_profile), (own, mean) -> pow(own - mean, 2))"
    )
    distance = f"sqrt(aggregate({squared_diffs}, 0d, (total, square) -> total + square)) AS distance"
    with warehouse.transaction():
        with_centroids = lookup_join(
            assignments,
            warehouse.replace(SEGMENT_PROFILES, segment_profiles),
            ["segment"],
        )
        warehouse.replace(
            PROVIDER_SEGMENTS,
            with_centroids.selectExpr(
                "provider_id", "coded_denials", "segment", distance
            ),
        )


def _build_provider_profiles(
    star: Star, reasons: DataFrame, categories: list[str], min_claims: int
) -> DataFrame:
    code_totals = star.totals(["provider_id", "denial_code"], ["claims", "denials"])
    categorized = lookup_join(
        code_totals, reasons, ["denial_code"], "left", key_source=star.claims()
    )
    category_counts = (
        expr(f"sum(if(denial_category = {quoted(name)}, denials, 0))")
        for name in categories
    )
    provider_totals = categorized.groupBy("provider_id").agg(
        expr("sum(claims) AS claims"),
        expr("sum(if(denial_category IS NULL, 0, denials)) AS coded_denials"),
        array(*category_counts).cast("array<long>").alias("counts"),
    )
    return provider_totals.where(
        f"claims >= {min_claims:d} AND coded_denials > 0"
    ).selectExpr(
        "provider_id",
        "coded_denials",
        "transform(counts, count -> count / coded_denials) AS profile",
    )


def _cluster_profiles(
    profiles: DataFrame, num_segments: int, num_runs: int
) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(1))
    features = profiles.withColumn("features", array_to_vector(col("profile")))
    fit_tasks = [
        partial(KMeans(k=num_segments, seed=seed, maxIter=100).fit, features)
        for seed in range(num_runs)
    ]
    best_model = min(
        run_concurrently(profiles.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    drop_summary(best_model)
    return best_model.transform(features).selectExpr(
        *profiles.columns, "prediction + 1 AS segment"
    )

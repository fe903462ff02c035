"""Denial rate comparisons: peer benchmarking and case-mix adjustment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from claimstar.functions.numbers import fraction, fraction_or_zero, money_total
from claimstar.model.star import Star
from claimstar.operators.joins import lookup_join, union_all
from claimstar.operators.numbering import rank_descending
from claimstar.schema import MIN_CLAIMS
from claimstar.session import get_shuffle_partitions
from claimstar.sources.scratch import (
    release_materialized,
    materialize,
    materialize_summary,
)

# Spark does not coalesce small partitions of a cached table, and the fitting loop reads the cached cells many times.
MIN_CELLS_PER_TASK = 20_000


def payer_excess_denials(star: Star) -> DataFrame:
    """Compare each payer's observed denials with those expected from each procedure's overall denial rate.

    Claims are pre-aggregated, so each procedure's window partition has only one row per payer.
    """
    cells = star.totals(
        ["payer_id", "cpt_code"], ["claims", "denials", "billed", "denied_billed"]
    )
    window_sql = "OVER (PARTITION BY cpt_code)"
    with_rates = cells.withColumn(
        "rate", fraction(f"sum(denials) {window_sql}", f"sum(claims) {window_sql}")
    )
    payers = with_rates.groupBy("payer_id").agg(
        expr("sum(claims) AS total_claims"),
        expr("sum(denials) AS denied_claims"),
        money_total("sum(denied_billed)").alias("total_denied_billed"),
        expr("sum(rate * claims) AS expected_denials"),
        expr("sum(rate * double(billed)) AS expected_denied_billed"),
    )
    return payers.withColumn(
        "observed_to_expected", fraction("denied_claims", "expected_denials")
    )


def provider_peer_outliers(star: Star, min_claims: int = MIN_CLAIMS) -> DataFrame:
    """Compute a denial rate z-score and specialty rank for each provider with at least `min_claims` claims.

    The z-score is relative to the pooled rate of the other providers in the specialty. A specialty can contain a
    large share of all providers, so provider rows are never windowed by specialty alone.
    """
    providers = materialize(
        star.totals(["provider_id", "specialty"], ["claims", "denials"]),
        "provider-totals",
    )
    specialties = providers.groupBy("specialty").agg(
        expr("sum(claims) AS specialty_claims"),
        expr("sum(denials) AS specialty_denials"),
    )
    eligible = providers.where(col("claims") >= min_claims).withColumn(
        "denial_rate", fraction("denials", "claims")
    )
    ranked = rank_descending(eligible, "specialty", "denial_rate", "specialty_rank")
    joined = lookup_join(
        ranked,
        materialize_summary(specialties, "specialties"),
        ["specialty"],
        key_source=eligible,
    )
    with_peer_rates = joined.withColumn(
        "peer_claims", expr("specialty_claims - claims")
    ).withColumn("peer_rate", fraction("specialty_denials - denials", "peer_claims"))
    return with_peer_rates.select(
        "provider_id",
        "specialty",
        expr("claims AS total_claims"),
        "denial_rate",
        "peer_claims",
        "peer_rate",
        fraction(
            "denial_rate - peer_rate", "sqrt(peer_rate * (1 - peer_rate) / claims)"
        ).alias("z_score"),
        "specialty_rank",
    )


def adjusted_denial_factors(star: Star, sweeps: int = 10) -> DataFrame:
    """Estimate a denial rate multiplier for each payer, procedure and provider, adjusted for the other two dimensions.

    Uses iterative proportional fitting with one pseudo-denial per member, which shrinks low-volume factors towards 1.
    Each sweep refits payers, then procedures, then providers: a member's factor becomes (denials + 1) / (expected + 1).

    Claims are aggregated once into (provider, payer, procedure) cells and cached, partitioned by provider. There are
    too many provider factors to broadcast, so they are recomputed with a window over at most payers * procedures
    cells. Each sweep therefore shuffles only the partial sums per payer and procedure.
    """
    if sweeps < 1:
        raise ValueError("at least one sweep is needed")
    totals = materialize(
        star.totals(["provider_id", "payer_id", "cpt_code"], ["claims", "denials"]),
        "factor-cells",
    )
    overall_rate, num_cells = totals.select(
        fraction_or_zero("sum(denials)", "sum(claims)"), count("*")
    ).first()
    with_baseline = totals.withColumn("baseline", col("claims") * overall_rate)
    num_partitions = min(
        1 + num_cells // MIN_CELLS_PER_TASK, get_shuffle_partitions(totals.sparkSession)
    )
    cells = (
        with_baseline.repartition(num_partitions, "provider_id")
        .sortWithinPartitions("provider_id")
        .persist()
    )
    provider_factor = expr(
        _factor_sql("payer * procedure", "OVER (PARTITION BY provider_id)")
    )

    def join_factors(
        rows: DataFrame, factors: DataFrame, key: str, name: str
    ) -> DataFrame:
        return lookup_join(
            rows.drop(name),
            factors.selectExpr(key, f"factor AS {name}"),
            [key],
            key_source=totals,
        )

    try:
        current = cells.withColumns({"procedure": lit(1.0), "provider": lit(1.0)})
        for _ in range(sweeps):
            payers = materialize_summary(
                _refit_factor(current, "payer_id", "procedure * provider"),
                "payer-factors",
            )
            current = join_factors(current, payers, "payer_id", "payer")
            procedures = materialize_summary(
                _refit_factor(current, "cpt_code", "payer * provider"),
                "procedure-factors",
            )
            fitted = join_factors(
                join_factors(cells, payers, "payer_id", "payer"),
                procedures,
                "cpt_code",
                "procedure",
            )
            current = fitted.withColumn("provider", provider_factor)
        providers = materialize(
            _refit_factor(fitted, "provider_id", "payer * procedure"),
            "provider-factors",
        )
    finally:
        cells.unpersist()
    release_materialized(totals)

    factors_by_dimension = {
        "payer": payers,
        "procedure": procedures,
        "provider": providers,
    }
    return union_all(
        rows.selectExpr(
            f"'{name}' AS dimension",
            f"string({rows.columns[0]}) AS member_key",
            *rows.columns[1:],
        )
        for name, rows in factors_by_dimension.items()
    )


def _factor_sql(other_factors: str, window_sql: str = "") -> str:
    return f"(sum(denials) {window_sql} + 1) / (sum(baseline * {other_factors}) {window_sql} + 1)"


def _refit_factor(cells: DataFrame, key: str, other_factors: str) -> DataFrame:
    return cells.groupBy(key).agg(
        expr("sum(claims) AS total_claims"),
        expr("sum(denials) AS denied_claims"),
        expr(f"{_factor_sql(other_factors)} AS factor"),
    )

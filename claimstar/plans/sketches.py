"""Approximate distinct counts and quantiles using mergeable sketches, so only the sketches are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx, xxhash64

from claimstar.model.star import SERVICE_MONTH
from claimstar.operators.joins import union_all
from claimstar.plans.facts import with_service_month
from claimstar.sources.tables import create_arrow_dataframe

# 2 ** 14 registers give a standard error of 0.8%, so an error of 5% is six standard errors away.
LOG2_REGISTERS = 14

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of its group's size.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_patient_counts(
    fact: DataFrame, log2_registers: int = LOG2_REGISTERS
) -> DataFrame:
    """Estimate distinct billed and denied patients per payer and month. Null keys mark subtotals and the grand total.

    Each claim updates one HyperLogLog sketch per count; the totals come from merging those sketches.
    """
    hashed = with_service_month(fact).withColumn("patient", xxhash64("patient_id"))
    sketches = hashed.groupBy("payer_id", SERVICE_MONTH).agg(
        expr("count(*) AS claims"),
        expr(f"hll_sketch_agg(patient, {log2_registers}) AS billed"),
        expr(
            f"hll_sketch_agg(if(is_denied = 1, patient, NULL), {log2_registers}) AS denied"
        ),
    )
    # cube() returns no grand total for empty input, so always add a placeholder row.
    padded = union_all(
        [sketches, create_arrow_dataframe(fact.sparkSession, [(0,)], "claims long")]
    )
    totals = padded.cube("payer_id", SERVICE_MONTH).agg(
        expr("sum(claims) AS total_claims"),
        expr("hll_sketch_estimate(hll_union_agg(billed, true)) AS patients"),
        expr("hll_sketch_estimate(hll_union_agg(denied, true)) AS denied_patients"),
        expr("grouping_id() = 3 AS is_grand_total"),
    )
    return totals.where("total_claims > 0 OR is_grand_total").drop("is_grand_total")


def payment_percentiles(
    fact: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate p50, p90 and p99 of days to payment and denied amounts, per payer and overall."""
    metrics = fact.selectExpr(
        "payer_id",
        "double(if(claim_status = 'Paid', datediff(paid_date, submitted_date), NULL)) AS days_to_payment",
        "double(if(is_denied = 1, billed_amount, NULL)) AS denied_billed",
    )
    unpivoted = metrics.unpivot("payer_id", None, "metric", "value").where(
        "value IS NOT NULL"
    )
    aggregates = unpivoted.groupingSets(
        [["metric", "payer_id"], ["metric"]], "metric", "payer_id"
    ).agg(
        expr("count(*) AS claim_count"),
        percentile_approx("value", list(QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantile_exprs = (
        f"CAST(quantiles[{index}] AS decimal(10,2)) AS {name}"
        for index, name in enumerate(QUANTILES)
    )
    return aggregates.selectExpr("metric", "payer_id", "claim_count", *quantile_exprs)

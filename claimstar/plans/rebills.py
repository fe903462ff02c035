"""Rebill detection for visits billed more than once under different claim IDs."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from claimstar.operators.asof import asof_join_forward
from claimstar.operators.components import connected_components
from claimstar.operators.joins import lookup_join
from claimstar.operators.numbering import running_total
from claimstar.sources.scratch import keeps_only_result, materialize

SERVICE_KEY = ("patient_id", "provider_id", "cpt_code", "service_date")
PATIENT_DAY_KEY = ("patient_id", "service_date")

# A correction changes one of these columns and leaves the other two unchanged.
CORRECTABLE_COLUMNS = ("provider_id", "cpt_code", "billed_amount")


@keeps_only_result
def denial_recovery(fact: DataFrame) -> DataFrame:
    """Match each denied claim to the next paid claim for the same service, if any, regardless of payer."""
    join_columns = [*SERVICE_KEY, "submitted_date"]
    denied = fact.where("is_denied = 1").select(
        *join_columns, "claim_id", "denial_code", "billed_amount"
    )
    paid = fact.where("claim_status = 'Paid'").select(
        *join_columns, "claim_key", "claim_id", "paid_amount"
    )
    return asof_join_forward(denied, paid, SERVICE_KEY, "submitted_date").selectExpr(
        "claim_id",
        "denial_code",
        "billed_amount",
        "next.claim_id AS recovered_by",
        "next.paid_amount AS recovered_amount",
        "datediff(next.submitted_date, submitted_date) AS days_to_rebill",
    )


@keeps_only_result
def rebill_clusters(fact: DataFrame) -> DataFrame:
    """Cluster transitively linked claims for the same patient and service date, and number the billing attempts.

    Two claims are linked when they match on at least two of provider, procedure and billed amount. Unlinked claims
    are excluded. `cluster_key` is the cluster's smallest claim key.
    """
    claims = _filter_multi_claim_days(fact)
    components = connected_components(_build_rebill_edges(claims)).withColumnRenamed(
        "node", "claim_key"
    )
    cluster_stats = components.groupBy("component").agg(
        expr("min(claim_key) AS cluster_key"), expr("count(*) AS cluster_size")
    )
    members = lookup_join(components, cluster_stats, ["component"]).join(
        claims, "claim_key"
    )
    attempts = members.select(
        "claim_id",
        "claim_status",
        "cluster_key",
        "cluster_size",
        "submitted_date",
        "claim_key",
    )
    numbered = running_total(
        attempts, "cluster_key", ["submitted_date", "claim_key"], lit(1), "attempt_no"
    )
    return numbered.drop("submitted_date", "claim_key")


def _filter_multi_claim_days(fact: DataFrame) -> DataFrame:
    """Keep claims that share a patient and service date. Hash collisions only add harmless false positives."""
    columns = [
        "claim_key",
        "claim_id",
        "claim_status",
        "submitted_date",
        *PATIENT_DAY_KEY,
        *CORRECTABLE_COLUMNS,
    ]
    hashed = fact.select(*columns, xxhash64(*PATIENT_DAY_KEY).alias("day_hash"))
    duplicates = materialize(
        hashed.groupBy("day_hash").count().where("count > 1"), "shared-days"
    )
    candidates = lookup_join(
        hashed,
        duplicates.drop("count"),
        ["day_hash"],
        "left_semi",
        key_source=duplicates,
        key_count="count",
    )
    return materialize(candidates.drop("day_hash"), "shared-day-claims")


def _build_rebill_edges(claims: DataFrame) -> DataFrame:
    """Build at most three edges per claim, preserving the connected components of the full pairwise graph.

    Each claim has three signatures, each with one correctable column set to null. Claims that share a signature are
    all linked, so it is enough to connect each to the smallest claim key with that signature.
    """
    signatures = [
        struct(
            *(
                when(lit(name in match_columns), col(name)).alias(name)
                for name in CORRECTABLE_COLUMNS
            ),
            *PATIENT_DAY_KEY,
        )
        for match_columns in combinations(CORRECTABLE_COLUMNS, 2)
    ]
    exploded = claims.select(
        col("claim_key").alias("a"), explode(array(*signatures)).alias("signature")
    )
    groups = exploded.groupBy("signature").agg(
        F.min("a").alias("b"), count("*").alias("size")
    )
    roots = materialize(groups.where("size > 1"), "signatures")
    edges = lookup_join(
        exploded, roots.drop("size"), ["signature"], key_source=roots, key_count="size"
    )
    return edges.where("a != b").select("a", "b")

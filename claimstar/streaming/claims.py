"""Claim-level streaming jobs for fact table loading, status tracking and overdue decision detection."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, lit, struct, unix_micros

from claimstar.functions.dates import AGING_BOUNDS, add_days
from claimstar.operators.dedup import dedup_stream_by_id
from claimstar.operators.joins import lookup_join
from claimstar.plans.cleaning import claim_versions
from claimstar.plans.facts import FACT_GENERATION
from claimstar.plans.feed import insert_first_versions
from claimstar.schema import VERSION_ORDER
from claimstar.sources.keyed import BucketedTable, MergeOnReadTable
from claimstar.sources.scratch import materialize
from claimstar.sources.warehouse import Warehouse
from claimstar.streaming.runner import StreamingJob

STATUSES = MergeOnReadTable("claim_statuses", "claim_id")
OPEN_CLAIMS = MergeOnReadTable(
    "open_claims", "claim_id", keep="decided_at IS NULL OR decided_at > due_at"
)
DECISION_TIMES = BucketedTable("decision_times", "claim_id")
OVERDUE_CLAIMS = "overdue_claims"
FEED_CLOCK = "feed_clock_micros"


def fact_load(feed: DataFrame, warehouse: Warehouse) -> StreamingJob:
    """Build a job that inserts new claims into the fact table and quarantines invalid records, each exactly once."""
    return StreamingJob(
        _get_load_stream_name(warehouse),
        warehouse,
        feed,
        partial(insert_first_versions, warehouse),
    )


def _get_load_stream_name(warehouse: Warehouse) -> str:
    """Return a stream name tied to the fact table's generation, so replacing the table replays the entire feed."""
    return f"fact_load_{warehouse.mark(FACT_GENERATION)}"


def claim_status(feed: DataFrame, warehouse: Warehouse) -> StreamingJob:
    """Build a job that maintains `claim_statuses` with each claim's latest status and a summary of its history."""
    columns = ["claim_id", *VERSION_ORDER, "claim_status", "denial_code", "paid_amount"]
    versions_df = dedup_stream_by_id(claim_versions(feed).select(*columns), "record_id")
    summary_df = versions_df.groupBy("claim_id").agg(
        F.max(struct(*columns[1:])).alias("newest"),
        expr("min(changed_at) AS first_changed_at"),
        expr("count(*) AS versions"),
        expr("bool_or(claim_status = 'Denied') AS ever_denied"),
    )
    statuses_df = summary_df.selectExpr(
        "claim_id",
        "newest.claim_status",
        "newest.denial_code",
        "newest.paid_amount",
        "first_changed_at",
        "newest.changed_at AS last_changed_at",
        "versions",
        "ever_denied",
    )
    return StreamingJob(
        "claim_status",
        warehouse,
        statuses_df,
        partial(STATUSES.update, warehouse),
        output_mode="update",
    )


def overdue_claims(
    feed: DataFrame, warehouse: Warehouse, days_allowed: int = AGING_BOUNDS[-1]
) -> StreamingJob:
    """Build a job that maintains `overdue_claims`: claims not decided within `days_allowed` of first becoming pending.

    Deadlines are evaluated in event time, using the feed's latest `changed_at`. Regardless of its version count, a
    claim's state is its first pending record and its first and last decision timestamps. That determines the time to
    decision unless the claim was decided both before and after it became pending. Only then are its stored decisions
    looked up, reading just its bucket.
    """
    # Group each decision twice: once by claim, and once by claim and timestamp so the timestamp is emitted for storage.
    events_df = claim_versions(feed).selectExpr(
        "*",
        "if(claim_status = 'Pending', NULL, changed_at) AS decision",
        "explode(if(claim_status = 'Pending', array(NULL), array(NULL, changed_at))) AS decided_at",
    )
    pending_expr = f"if(decision IS NULL, struct({', '.join(VERSION_ORDER)}, payer_id, billed_amount), NULL)"
    states_df = events_df.groupBy("claim_id", "decided_at").agg(
        expr(f"min({pending_expr}) AS first_pending"),
        expr("min(decision) AS first_decision"),
        expr("max(decision) AS last_decision"),
        expr("max(changed_at) AS last_change"),
    )
    return StreamingJob(
        "overdue_claims",
        warehouse,
        states_df,
        partial(_update_overdue, warehouse, days_allowed),
        "update",
    )


def _update_overdue(
    warehouse: Warehouse, days_allowed: int, changed: DataFrame
) -> None:
    states_df = materialize(changed, "claim-states")
    DECISION_TIMES.append(
        warehouse,
        states_df.where("decided_at IS NOT NULL").select("claim_id", "decided_at"),
    )
    pending_df = states_df.where("first_pending IS NOT NULL").selectExpr(
        "claim_id",
        "first_pending.payer_id",
        "first_pending.billed_amount",
        "first_pending.changed_at AS pending_since",
        "if(first_decision >= pending_since, first_decision, NULL) AS first_answer",
        "first_decision < pending_since AND last_decision >= pending_since AS was_reopened",
    )
    reopened_df = pending_df.where("was_reopened").select("claim_id", "pending_since")
    decisions_df = lookup_join(
        DECISION_TIMES.buckets_of(warehouse, reopened_df), reopened_df, ["claim_id"]
    )
    later_decisions_df = decisions_df.where("decided_at >= pending_since")
    next_decision_df = later_decisions_df.groupBy("claim_id").agg(
        expr("min(decided_at) AS answer")
    )
    updates_df = pending_df.join(next_decision_df, "claim_id", "left").select(
        "claim_id",
        "payer_id",
        "billed_amount",
        "pending_since",
        add_days("pending_since", days_allowed).alias("due_at"),
        coalesce("first_answer", "answer").alias("decided_at"),
    )
    OPEN_CLAIMS.update(warehouse, updates_df)

    max_event_micros = states_df.select(
        greatest(F.max(unix_micros("last_change")), lit(warehouse.mark(FEED_CLOCK)))
    ).first()[0]
    overdue_condition = (
        "false"
        if max_event_micros is None
        else f"unix_micros(due_at) < {max_event_micros}"
    )
    warehouse.set_mark(FEED_CLOCK, max_event_micros)
    warehouse.define(
        OVERDUE_CLAIMS,
        f"SELECT * FROM {{{OPEN_CLAIMS.name}}} WHERE {overdue_condition}",
    )

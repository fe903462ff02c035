"""Summary tables maintained incrementally from a change feed of claim versions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from claimstar.functions.numbers import money_total
from claimstar.model.star import TOTALS, Star
from claimstar.operators.joins import filter_by_keys, union_all
from claimstar.operators.revisions import apply_summary_deltas, revisions
from claimstar.plans.batches import BatchJournal
from claimstar.plans.facts import with_service_month
from claimstar.plans.feed import loadable_records
from claimstar.schema import VERSION_ORDER
from claimstar.sources.scratch import release_materialized, materialize
from claimstar.sources.warehouse import Warehouse

# Columns needed to add a claim to a summary and retract it later.
COUNTED_COLUMNS = (
    "claim_id",
    "payer_id",
    "service_date",
    "claim_status",
    "is_denied",
    "billed_amount",
    "paid_amount",
)


@dataclass(frozen=True)
class RunningSummary:
    """An aggregate table that counts each claim once, at its latest version.

    `counts` and `amounts` map its columns to the star's measures. `update` keeps a ledger of added and retracted
    versions, so it only reprocesses incoming claims. Streaming jobs track this in their own state and call `add`.
    """

    name: str
    by: tuple[str, ...]
    counts: Mapping[str, str]
    amounts: Mapping[str, str]

    @property
    def ledger(self) -> str:
        return f"{self.name}_ledger"

    def start(self, warehouse: Warehouse, claims: DataFrame) -> None:
        """Initialize the summary from the baseline claims that predate the feed."""
        warehouse.replace(
            self.name,
            self._summarize(with_service_month(claims).withColumn("sign", lit(1))),
        )

    def update(
        self,
        warehouse: Warehouse,
        records: DataFrame,
        baseline: DataFrame | None = None,
    ) -> DataFrame:
        """Apply cleaned records and return the updated summary. Replayed records have no effect.

        `baseline` holds the claims used to initialize the summary, or at least those that appear in `records`.
        """
        incoming = records.selectExpr(*COUNTED_COLUMNS, *VERSION_ORDER)
        history_sources = [incoming.limit(0)]
        if baseline is not None:
            history_sources.append(baseline.selectExpr(*COUNTED_COLUMNS))
        if self.ledger in warehouse:
            history_sources.append(
                warehouse.read(self.ledger).where("sign = 1").drop("sign")
            )
        history = filter_by_keys(union_all(history_sources), incoming, "claim_id")

        with warehouse.transaction():
            changes = warehouse.append(
                self.ledger, revisions(history, incoming, "claim_id", VERSION_ORDER)
            )
            return self.add(warehouse, with_service_month(changes))

    def add(self, warehouse: Warehouse, changes: DataFrame) -> DataFrame:
        """Add claims with `sign` 1, retract those with `sign` -1, and return the updated summary."""
        deltas = self._summarize(changes)
        current = (
            warehouse.read(self.name) if self.name in warehouse else deltas.limit(0)
        )
        return warehouse.replace(
            self.name,
            apply_summary_deltas(current, deltas, self.by, count="total_claims"),
        )

    def _summarize(self, changes: DataFrame) -> DataFrame:
        counts = (
            expr(f"sum(sign * {TOTALS[measure]}) AS {name}")
            for name, measure in self.counts.items()
        )
        amounts = (
            money_total(f"sum(sign * {TOTALS[measure]})").alias(name)
            for name, measure in self.amounts.items()
        )
        return changes.groupBy(*self.by).agg(*counts, *amounts)


MONTHLY_SUMMARY = RunningSummary(
    "monthly_summary",
    by=("payer_id", "service_month"),
    counts={
        "total_claims": "claims",
        "denied_claims": "denials",
        "pending_claims": "pending",
    },
    amounts={"total_denied_billed": "denied_billed", "total_paid": "payments"},
)


def refresh_monthly_summary(warehouse: Warehouse, star: Star, feed: DataFrame) -> None:
    """Apply unprocessed feed batches to the payer-by-month summary, committing after each batch.

    `star` holds the baseline claims that predate the feed. It is aggregated on the first run. After that it is only
    scanned once per run, to look up the claims that the feed changes.
    """
    if MONTHLY_SUMMARY.name not in warehouse:
        MONTHLY_SUMMARY.start(warehouse, star.claims())
    journal = BatchJournal(warehouse, "summarized_batches")
    pending_batches = journal.pending(feed)
    if not pending_batches:
        return
    loadable = loadable_records(feed.where(col("batch_no").isin(pending_batches)), star)
    records = materialize(
        loadable.selectExpr(*COUNTED_COLUMNS, *VERSION_ORDER, "batch_no"),
        "records",
        ["batch_no"],
    )
    baseline = materialize(
        filter_by_keys(star.claims().selectExpr(*COUNTED_COLUMNS), records, "claim_id"),
        "original-claims",
    )
    for batch_no in pending_batches:
        with warehouse.transaction():
            MONTHLY_SUMMARY.update(
                warehouse, records.where(col("batch_no") == batch_no), baseline
            )
            journal.record(batch_no)
    release_materialized(records, baseline)

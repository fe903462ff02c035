"""Load a feed's numbered batches as successive exports, committing each batch atomically."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimstar.model.star import Star
from claimstar.plans import cleaning, facts
from claimstar.plans.loading import (
    Outcome,
    ClassifiedClaims,
    StageCounts,
    find_loaded_ids,
    mark_loaded,
    classify_claims,
)
from claimstar.session import run_concurrently
from claimstar.sources.scratch import release_materialized, materialize
from claimstar.sources.tables import create_arrow_dataframe
from claimstar.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

BATCH_LOG = "batch_quarantine_log"
BATCH_SET_ASIDE = "batch_claims_set_aside"


@dataclass(frozen=True)
class BatchJournal:
    """Tracks a job's completed batches and their counts. The journal is committed together with the job's tables."""

    warehouse: Warehouse
    name: str

    @property
    def entries(self) -> list[dict[str, int]]:
        return self.warehouse.mark(self.name, [])

    def pending(self, feed: DataFrame) -> list[int]:
        """Return the feed's unprocessed batch numbers in ascending order."""
        feed_batches = {
            row.batch_no for row in feed.select("batch_no").distinct().collect()
        }
        return sorted(
            feed_batches.difference(entry["batch_no"] for entry in self.entries)
        )

    def record(self, batch_no: int, **counts: int) -> None:
        """Record a batch as completed. Call this inside the transaction that applies the batch."""
        self.warehouse.set_mark(
            self.name, [*self.entries, {"batch_no": batch_no, **counts}]
        )


def load_batches(warehouse: Warehouse, feed: DataFrame) -> None:
    """Load pending batches in order, deduplicating and cleaning each independently.

    A constraint violation in any new claim rejects its whole batch; the batch is still logged and counted, and later
    batches continue. Each batch is committed with its journal entry, so a restart resumes after the last commit.

    Cleaning and the fact table lookup do not depend on earlier batches, so they run once for all pending batches.
    """
    journal = BatchJournal(warehouse, facts.LOADED_BATCHES)
    pending = journal.pending(feed)
    if not pending:
        return
    raw = feed.where(col("batch_no").isin(pending))
    claims = facts.validate_claims(
        cleaning.deduplicate(raw, ["batch_no"]), Star(warehouse.read), export=raw
    )
    setup_jobs = [
        partial(materialize, claims, "assessed-claims", partition_by=["batch_no"]),
        partial(materialize, find_loaded_ids(warehouse, raw), "loaded-ids"),
        warehouse.read(facts.FACT).count,
    ]
    validated, existing_ids, fact_rows = run_concurrently(warehouse.spark, setup_jobs)

    inserted_batches: list[int] = []
    for batch_no in pending:
        newly_loaded = validated.where(
            col("batch_no").isin(inserted_batches) & col("rejection_reason").isNull()
        )
        loaded_ids = existing_ids.union(newly_loaded.select("claim_id")).distinct()
        classified = classify_claims(
            mark_loaded(validated.where(col("batch_no") == batch_no), loaded_ids)
        )
        with warehouse.transaction():
            counts = _write_batch(warehouse, classified)
            fact_rows += counts.inserted
            journal.record(batch_no, **counts._asdict(), fact_rows=fact_rows)
        release_materialized(classified.claims)
        logger.info("batch %d: %s", batch_no, counts)
        if counts.inserted:
            inserted_batches.append(batch_no)
    release_materialized(validated, existing_ids)


def _write_batch(warehouse: Warehouse, classified: ClassifiedClaims) -> StageCounts:
    log = cleaning.with_logged_at(
        classified.rows(Outcome.REJECTED).select(
            "batch_no", "claim_id", "rejection_reason"
        )
    )
    writes = [
        partial(warehouse.append, BATCH_LOG, log),
        partial(
            warehouse.append,
            BATCH_SET_ASIDE,
            classified.rows(Outcome.UNDATED, Outcome.VIOLATION),
        ),
    ]
    has_violations = classified.count(Outcome.VIOLATION) > 0
    if not has_violations:
        writes.append(
            partial(facts.append_claims, warehouse, classified.rows(Outcome.NEW))
        )
    run_concurrently(warehouse.spark, writes)
    return classified.stage_counts(
        (Outcome.REJECTED,),
        inserted=0 if has_violations else classified.count(Outcome.NEW),
    )


def batch_counts(warehouse: Warehouse) -> DataFrame:
    """Return one row per loaded batch with its stage counts and the resulting fact table row count."""
    fields = [*StageCounts._fields, "fact_rows"]
    entries = BatchJournal(warehouse, facts.LOADED_BATCHES).entries
    rows = [[entry[name] for name in ("batch_no", *fields)] for entry in entries]
    return create_arrow_dataframe(
        warehouse.spark,
        rows,
        ", ".join(["batch_no int", *(f"{name} long" for name in fields)]),
    )

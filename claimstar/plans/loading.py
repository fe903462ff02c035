"""Load claim exports into the fact table. Loads are insert-only: existing claims are never updated."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum, auto
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, expr, lit

from claimstar.functions.rules import first_match, quoted
from claimstar.model.star import Star
from claimstar.operators.joins import union_all
from claimstar.plans import cleaning, facts
from claimstar.plans.facts import FACT, ConstraintError
from claimstar.session import run_concurrently
from claimstar.sources.scratch import materialize, scratch_scope
from claimstar.sources.tables import create_arrow_dataframe
from claimstar.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

QUARANTINE_LOG = "quarantine_log"
SET_ASIDE = "claims_set_aside"
STAGE_COUNTS = "stage_row_counts"
RECONCILIATION = "load_reconciliation"
FILE_OUTCOMES = "claim_outcomes_by_file"


class Outcome(StrEnum):
    """The result of classifying a claim. Each claim in an export has exactly one outcome."""

    REJECTED = auto()
    UNDATED = auto()
    KNOWN = auto()
    VIOLATION = auto()
    NEW = auto()


class OnViolation(StrEnum):
    """How a load handles new claims that pass the validity rules but violate a fact table constraint.

    `SET_ASIDE` writes them to a separate table, along with claims that have no submission date. `QUARANTINE` logs
    both kinds like any other rejected claim. `FAIL` raises and leaves the warehouse unchanged.
    """

    SET_ASIDE = auto()
    QUARANTINE = auto()
    FAIL = auto()


class StageCounts(NamedTuple):
    """Row counts for each stage of a load."""

    raw_rows: int
    deduplicated: int
    quarantined: int
    accepted: int
    violations: int
    inserted: int


@dataclass(frozen=True)
class ClassifiedClaims:
    """An export's cleaned claims, materialized once and partitioned by outcome."""

    claims: DataFrame
    sizes: Counter[Outcome]
    raw_rows: int
    distinct_ids: int

    @classmethod
    def write(cls, df: DataFrame) -> ClassifiedClaims:
        """Materialize the claims and collect their row counts in the same pass."""
        observation = Observation()
        metrics = [
            f"count_if(outcome = '{outcome}') AS {outcome}" for outcome in Outcome
        ]
        metrics += [
            "coalesce(sum(copies), 0) AS raw_rows",
            "count(claim_id) AS distinct_ids",
        ]
        claims = materialize(
            df.observe(observation, *map(expr, metrics)), "screened-claims", ["outcome"]
        )
        counts = observation.get
        outcome_counts = Counter({outcome: counts[outcome] for outcome in Outcome})
        return cls(claims, outcome_counts, counts["raw_rows"], counts["distinct_ids"])

    def rows(self, *outcomes: Outcome) -> DataFrame:
        return self.claims.where(col("outcome").isin(*map(str, outcomes))).drop(
            "outcome", "copies"
        )

    def count(self, *outcomes: Outcome) -> int:
        return sum(self.sizes[outcome] for outcome in outcomes)

    def stage_counts(
        self, quarantined: tuple[Outcome, ...], inserted: int
    ) -> StageCounts:
        return StageCounts(
            raw_rows=self.raw_rows,
            deduplicated=self.count(*Outcome),
            quarantined=self.count(*quarantined),
            accepted=self.count(Outcome.KNOWN, Outcome.VIOLATION, Outcome.NEW),
            violations=self.count(Outcome.VIOLATION),
            inserted=inserted,
        )


def mark_loaded(claims: DataFrame, loaded_ids: DataFrame | None) -> DataFrame:
    """Add an `is_loaded` flag to deduplicated claims. Applied right after deduplication, the join reuses its shuffle."""
    if loaded_ids is None:
        return claims.withColumn("is_loaded", lit(False))
    return claims.join(
        loaded_ids.selectExpr("claim_id", "true AS is_loaded"), "claim_id", "left"
    )


def classify_claims(claims: DataFrame) -> ClassifiedClaims:
    """Assign an outcome to each claim. The input must be deduplicated, validated and flagged with `is_loaded`."""
    rules = {
        Outcome.REJECTED: f"rejection_reason IN ({', '.join(map(quoted, cleaning.REJECTION_RULES))})",
        Outcome.UNDATED: f"rejection_reason = {quoted(cleaning.UNDATED)}",
        Outcome.KNOWN: "is_loaded",
        Outcome.VIOLATION: "rejection_reason IS NOT NULL",
        Outcome.NEW: "true",
    }
    return ClassifiedClaims.write(
        claims.withColumn("outcome", first_match(rules)).drop("is_loaded")
    )


def find_loaded_ids(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Return the export's claim IDs that already exist in the fact table."""
    return facts.find_existing_ids(warehouse, cleaning.trim_text(raw, ["claim_id"]))


@scratch_scope()
def load_export(
    warehouse: Warehouse,
    raw: DataFrame,
    on_violation: OnViolation = OnViolation.SET_ASIDE,
    audited: bool = False,
    logged_at: datetime | None = None,
    other_date_formats: Sequence[str] = (),
) -> StageCounts:
    """Append new claims to the fact table and overwrite the quarantine log, `claims_set_aside` and the stage counts.

    The load is atomic and idempotent: an interrupted load can be retried, and a rerun inserts nothing. An `audited`
    load also writes a reconciliation, at the cost of a second fact table lookup, and commits only if every claim is
    found in one of the output tables. `other_date_formats` lists additional Spark datetime patterns to accept. If the
    input has a `file_name` column, outcome counts per file are also written.
    """
    is_initial = not warehouse.folders(FACT)
    loaded_ids = None if is_initial else find_loaded_ids(warehouse, raw)
    classified = _classify_export(
        raw, Star(warehouse.read), loaded_ids, other_date_formats
    )
    with warehouse.transaction():
        counts = _write_export(warehouse, classified, on_violation, logged_at)
        if audited:
            _verify_written_counts(
                warehouse,
                classified,
                None if is_initial else classified.rows(Outcome.KNOWN, Outcome.NEW),
            )
    return counts


@scratch_scope()
def rebuild_star(
    warehouse: Warehouse,
    raw: DataFrame,
    dimensions: Star,
    on_violation: OnViolation = OnViolation.SET_ASIDE,
) -> StageCounts:
    """Rebuild the star schema from the given dimensions and an audited load of one export, rolling back on error."""
    with warehouse.transaction():
        facts.create_fact(warehouse)
        tasks = [
            partial(_classify_export, raw, dimensions, None),
            partial(facts.copy_dimensions, dimensions, warehouse),
        ]
        classified, _ = run_concurrently(warehouse.spark, tasks)
        counts = _write_export(warehouse, classified, on_violation)
        _verify_written_counts(warehouse, classified)
    return counts


def _classify_export(
    raw: DataFrame,
    dimensions: Star,
    loaded_ids: DataFrame | None,
    date_formats: Sequence[str] = (),
) -> ClassifiedClaims:
    claims, export = (
        cleaning.reformat_dates(df, date_formats)
        for df in (cleaning.deduplicate(raw), raw)
    )
    return classify_claims(
        facts.validate_claims(mark_loaded(claims, loaded_ids), dimensions, export)
    )


def _write_export(
    warehouse: Warehouse,
    classified: ClassifiedClaims,
    on_violation: OnViolation,
    logged_at: datetime | None = None,
) -> StageCounts:
    if on_violation == OnViolation.FAIL and (
        violations := classified.count(Outcome.VIOLATION)
    ):
        examples = (
            classified.rows(Outcome.VIOLATION)
            .select("claim_id", "rejection_reason")
            .take(5)
        )
        raise ConstraintError(
            f"{violations} claims break a constraint, such as {[tuple(row) for row in examples]}"
        )

    quarantined = (Outcome.REJECTED,)
    set_aside = (Outcome.UNDATED, Outcome.VIOLATION)
    if on_violation == OnViolation.QUARANTINE:
        quarantined = quarantined + set_aside
        set_aside = ()
    counts = classified.stage_counts(
        quarantined, inserted=classified.count(Outcome.NEW)
    )
    audit_tables = {
        QUARANTINE_LOG: cleaning.to_quarantine_entries(
            classified.rows(*quarantined), logged_at
        ),
        SET_ASIDE: classified.rows(*set_aside),
        STAGE_COUNTS: create_arrow_dataframe(
            warehouse.spark, counts._asdict().items(), "stage string, row_count long"
        ),
    }
    if "file_name" in classified.claims.columns:
        audit_tables[FILE_OUTCOMES] = _outcomes_by_file(
            classified.claims, quarantined, set_aside
        )
    with warehouse.transaction():
        warehouse.drop(FILE_OUTCOMES)
        insert_task = partial(
            facts.append_claims, warehouse, classified.rows(Outcome.NEW)
        )
        run_concurrently(
            warehouse.spark, [insert_task, partial(warehouse.replace_all, audit_tables)]
        )
    logger.info("loaded an export: %s", counts)
    return counts


def _outcomes_by_file(
    claims: DataFrame, quarantined: Sequence[Outcome], set_aside: Sequence[Outcome]
) -> DataFrame:
    outcome_groups = {
        "quarantined": quarantined,
        "loaded": [Outcome.NEW],
        "set_aside": set_aside,
    }
    conditions = {
        name: col("outcome").isin(list(map(str, outcomes)))
        for name, outcomes in outcome_groups.items()
    }
    is_reformatted = (
        col("is_reformatted") if "is_reformatted" in claims.columns else lit(False)
    )
    conditions["reformatted"] = conditions["loaded"] & is_reformatted
    return claims.groupBy("file_name").agg(
        *(count_if(cond).alias(name) for name, cond in conditions.items())
    )


def _verify_written_counts(
    warehouse: Warehouse,
    classified: ClassifiedClaims,
    accepted: DataFrame | None = None,
) -> None:
    count_rows = [(classified.raw_rows, classified.distinct_ids)]
    source_counts = create_arrow_dataframe(
        warehouse.spark, count_rows, "raw_rows long, distinct_claim_ids long"
    )
    counts = warehouse.replace(
        RECONCILIATION, _compare_counts(warehouse, source_counts, accepted)
    ).first()
    total_written = (
        counts.loaded_to_fact
        + counts.quarantined
        + counts.no_submitted_date
        + counts.constraint_breakers
    )
    if total_written != classified.count(*Outcome):
        raise ConstraintError(
            f"{classified.count(*Outcome)} claims came in, but {total_written} were written"
        )


def reconcile(
    warehouse: Warehouse, raw: DataFrame, accepted: DataFrame | None = None
) -> DataFrame:
    """Return a single row reconciling the last export's claim ID count with the output tables.

    `unaccounted_for` equals the number of claims that have no submission date or violate a constraint, minus one if
    any claim ID is null. If the fact table also contains other exports, pass this export's `accepted` claims to count
    only those.
    """
    source_counts = raw.selectExpr(
        "count(*) AS raw_rows", "count(DISTINCT trim(claim_id)) AS distinct_claim_ids"
    )
    return _compare_counts(warehouse, source_counts, accepted)


def _compare_counts(
    warehouse: Warehouse, source_counts: DataFrame, accepted: DataFrame | None
) -> DataFrame:
    loaded = (
        warehouse.read(FACT)
        if accepted is None
        else facts.find_existing_ids(warehouse, accepted)
    )
    is_undated = f"rejection_reason = {quoted(cleaning.UNDATED)}"
    counts = union_all(
        [
            source_counts,
            loaded.selectExpr("count(*) AS loaded_to_fact"),
            warehouse.read(QUARANTINE_LOG).selectExpr("count(*) AS quarantined"),
            warehouse.read(SET_ASIDE).selectExpr(
                f"count_if({is_undated}) AS no_submitted_date",
                f"count_if(NOT {is_undated}) AS constraint_breakers",
            ),
        ]
    )
    return counts.selectExpr(
        *(f"max({name}) AS {name}" for name in counts.columns)
    ).selectExpr(
        "raw_rows",
        "distinct_claim_ids",
        "loaded_to_fact",
        "quarantined",
        "distinct_claim_ids - loaded_to_fact - quarantined AS unaccounted_for",
        "no_submitted_date",
        "constraint_breakers",
    )

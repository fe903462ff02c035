"""Apply a change feed of claim versions, either merging it into the fact table or releasing quarantined claims.

Unlike an export, a feed is not deduplicated by claim ID. Each record is validated independently, so an invalid version
never masks a valid one. Versions are ordered by `changed_at`, then `record_id`.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, when

from claimstar.model.star import Star
from claimstar.operators.dedup import first_per_key, last_per_key
from claimstar.operators.joins import filter_by_keys, prefilter_by_keys, union_all
from claimstar.plans import cleaning, facts
from claimstar.plans.facts import FACT, INSERTED_RECORDS, MERGED_VERSIONS
from claimstar.plans.loading import QUARANTINE_LOG
from claimstar.schema import CLEAN_COLUMNS, FACT_CLAIMS, VERSION_ORDER
from claimstar.session import run_concurrently
from claimstar.sources.scratch import release_materialized, materialize, scratch_scope
from claimstar.sources.tables import create_arrow_dataframe
from claimstar.sources.warehouse import Warehouse

QUARANTINED_RECORDS = "quarantined_records"
RELEASED_CLAIMS = "released_claims"

# Maximum number of stale claim keys broadcast per file rewrite pass. A file that exceeds it gets its own pass.
KEYS_PER_PASS = 8_000_000


class MergeResult(NamedTuple):
    """The changed and unchanged fact rows after a merge. Changed rows have an `action` of inserted or updated."""

    changed: DataFrame
    unchanged: DataFrame


def loadable_records(feed: DataFrame, star: Star) -> DataFrame:
    """Return the cleaned feed records that pass fact table validation."""
    return (
        facts.validate_claims(feed, star)
        .where("rejection_reason IS NULL")
        .drop("rejection_reason")
    )


@contextmanager
def _validated_feed(
    feed: DataFrame, star: Star
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Validate and materialize a feed once, then yield its loadable and rejected records."""
    validated = facts.validate_claims(feed, star).withColumn(
        "is_loadable", expr("rejection_reason IS NULL")
    )
    records = materialize(validated, "screened-records", partition_by=["is_loadable"])
    yield records.where("is_loadable").drop(
        "is_loadable", "rejection_reason"
    ), records.where("NOT is_loadable")
    release_materialized(records)


def _quarantine_records(warehouse: Warehouse, refused: DataFrame) -> None:
    """Log each rejected record once, even if redelivered. Only the input's batch range is checked for duplicates."""
    entries = cleaning.with_logged_at(
        refused.select(
            "record_id", "claim_id", "rejection_reason", "batch_no"
        ).distinct()
    )
    if QUARANTINED_RECORDS in warehouse:
        min_batch, max_batch = refused.selectExpr(
            "min(batch_no)", "max(batch_no)"
        ).first()
        logged = warehouse.read(QUARANTINED_RECORDS).where(
            col("batch_no").between(min_batch, max_batch)
        )
        entries = entries.join(logged, "record_id", "left_anti")
    else:
        warehouse.create(QUARANTINED_RECORDS, entries.schema, partition_by="batch_no")
    warehouse.append(QUARANTINED_RECORDS, entries)


def insert_first_versions(warehouse: Warehouse, feed: DataFrame) -> None:
    """Insert the first loadable record, ordered by batch and record ID, for each claim not yet in the fact table.

    `inserted_records` tracks the source record of each inserted claim. The operation is idempotent. The fact table is
    only scanned on the first run, to build the claim ID index.
    """
    with _validated_feed(feed, Star(warehouse.read)) as (
        loadable,
        rejected,
    ), warehouse.transaction():
        tasks = [
            partial(_insert_new, warehouse, loadable),
            partial(_quarantine_records, warehouse, rejected),
        ]
        run_concurrently(warehouse.spark, tasks)


def _insert_new(warehouse: Warehouse, loadable: DataFrame) -> None:
    facts.enable_claim_id_index(warehouse)
    first_versions = first_per_key(loadable, ["claim_id"], ["batch_no", "record_id"])
    new_claims = first_versions.join(
        facts.find_existing_ids(warehouse, loadable), "claim_id", "left_anti"
    )
    facts.append_claims(warehouse, warehouse.append(INSERTED_RECORDS, new_claims))


def merge_latest_versions(
    warehouse: Warehouse, feed: DataFrame, keys_per_wave: int = KEYS_PER_PASS
) -> MergeResult:
    """Upsert the latest loadable version of each claim into the fact table.

    Updated claims keep their surrogate key. Only files containing an updated claim are rewritten, and their other rows
    are copied without a shuffle. `merged_versions` tracks the applied versions, so a late-arriving version cannot
    overwrite a newer one.
    """
    with scratch_scope(), _validated_feed(feed, Star(warehouse.read)) as (
        loadable,
        rejected,
    ), warehouse.transaction():
        changes = materialize(
            _compare_with_fact(warehouse, loadable),
            "claim-changes",
            partition_by=["action"],
        )
        tasks = [
            partial(_apply_changes, warehouse, changes, keys_per_wave),
            partial(
                warehouse.append,
                MERGED_VERSIONS,
                changes.select("claim_id", *VERSION_ORDER, "action"),
            ),
            partial(_quarantine_records, warehouse, rejected),
        ]
        return run_concurrently(warehouse.spark, tasks)[0]


def _compare_with_fact(warehouse: Warehouse, loadable: DataFrame) -> DataFrame:
    """Return each claim's latest version, if newer than any already merged, with its `action`, stored key and file ID.

    The fact side of the join is projected to the claim ID, the surrogate key and hashes of the values and file path.
    """
    candidates = [loadable.withColumn("is_merged", lit(False))]
    if MERGED_VERSIONS in warehouse:
        merged = filter_by_keys(warehouse.read(MERGED_VERSIONS), loadable, "claim_id")
        candidates.append(
            merged.selectExpr("claim_id", *VERSION_ORDER, "true AS is_merged")
        )
    latest = last_per_key(
        union_all(candidates), ["claim_id"], [*VERSION_ORDER, "is_merged"]
    ).where("NOT is_merged")

    row_hash = f"xxhash64({', '.join(CLEAN_COLUMNS)})"
    existing = warehouse.read(FACT).selectExpr(
        "claim_id",
        "claim_key AS stored_key",
        f"{_file_id_sql('_metadata.file_path')} AS file_id",
        f"{row_hash} AS stored",
    )
    action = f"if(stored_key IS NULL, 'inserted', if(stored = {row_hash}, 'unchanged', 'updated'))"
    return latest.join(
        prefilter_by_keys(existing, loadable, "claim_id"), "claim_id", "left"
    ).selectExpr(
        *CLEAN_COLUMNS, *VERSION_ORDER, "stored_key", "file_id", f"{action} AS action"
    )


def _relative_path_sql(path: str) -> str:
    """Return SQL that extracts a fact file's relative path: `<table>/<write>/<month>/<file>`."""
    return f"substring_index({path}, '/', -4)"


def _file_id_sql(path: str) -> str:
    return f"xxhash64({_relative_path_sql(path)})"


def _apply_changes(
    warehouse: Warehouse, changes: DataFrame, keys_per_wave: int
) -> MergeResult:
    updated = changes.where("action = 'updated'").withColumnRenamed(
        "stored_key", "claim_key"
    )
    for paths in _plan_rewrite_passes(warehouse, updated, keys_per_wave):
        file_ids = create_arrow_dataframe(warehouse.spark, zip(paths), "file_id long")
        stale_keys = broadcast(
            updated.join(file_ids, "file_id", "left_semi").select("claim_key")
        )
        warehouse.append(
            FACT,
            warehouse.take_files(FACT, paths.values()).join(
                stale_keys, "claim_key", "left_anti"
            ),
        )

    unchanged = facts.read_fact(warehouse)
    last_key = warehouse.mark(facts.LAST_CLAIM_KEY)
    inserted = facts.assign_surrogate_keys(
        warehouse, changes.where("action = 'inserted'")
    ).rows
    claims = union_all(
        df.selectExpr(*FACT_CLAIMS.columns) for df in (updated, inserted)
    )
    action = f"if(claim_key > {last_key}, 'inserted', 'updated') AS action"
    return MergeResult(
        facts.write_claims(warehouse, claims).selectExpr(*FACT_CLAIMS.columns, action),
        unchanged,
    )


def _plan_rewrite_passes(
    warehouse: Warehouse, updated: DataFrame, keys_per_wave: int
) -> list[dict[int, str]]:
    """Group the files containing updated claims into rewrite passes, each mapping file ID to path.

    The paths are collected to the driver because the manifest needs them.
    """
    input_files = create_arrow_dataframe(
        warehouse.spark, zip(warehouse.read(FACT).inputFiles()), "url string"
    )
    paths = input_files.selectExpr(
        f"{_file_id_sql('url')} AS file_id", f"{_relative_path_sql('url')} AS path"
    )
    passes, remaining_capacity = [], 0
    for file in sorted(
        updated.groupBy("file_id").count().join(paths, "file_id").collect(),
        key=lambda row: row.path,
    ):
        if file["count"] > remaining_capacity:
            passes.append({})
            remaining_capacity = keys_per_wave
        passes[-1][file.file_id] = file.path
        remaining_capacity -= file["count"]
    return passes


def replay_quarantine(
    warehouse: Warehouse, log: DataFrame, feed: DataFrame, star: Star
) -> None:
    """Split a quarantine log into `released_claims`, ready to load, and a log of the claims that remain quarantined.

    A claim is released with the values of its earliest loadable record. Null and empty IDs never match. Both
    tables are overwritten, so load the released claims before replaying the remaining log.
    """
    corrections = first_per_key(
        loadable_records(feed, star).where("claim_id != ''"),
        ["claim_id"],
        VERSION_ORDER,
    )
    replayed = log.join(
        corrections.withColumnRenamed("changed_at", "corrected_at"), "claim_id", "left"
    )
    warehouse.write_routed(
        replayed,
        when(col("record_id").isNull(), QUARANTINE_LOG).otherwise(RELEASED_CLAIMS),
        replace={
            QUARANTINE_LOG: log.columns,
            RELEASED_CLAIMS: [
                *CLEAN_COLUMNS,
                "rejection_reason",
                "record_id",
                "corrected_at",
            ],
        },
    )

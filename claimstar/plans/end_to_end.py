"""End-to-end pipeline from CSV files to published reports, in four stages that can also be run individually."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from enum import StrEnum, auto

from pyspark.sql import SparkSession

from claimstar.model.star import Star
from claimstar.plans import dimensions, facts, file_audit, loading, reports, staging
from claimstar.plans.loading import OnViolation
from claimstar.schema import DIMENSIONS, RAW_CLAIMS
from claimstar.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

FINISHED_STAGE = "finished_stage"


class Stage(StrEnum):
    """Pipeline stages in execution order. Rerunning a stage marks all downstream stages as incomplete."""

    RESET = auto()
    STAGE = auto()
    LOAD = auto()
    PUBLISH = auto()


class StageOrderError(RuntimeError):
    """Raised when a stage is requested before the previous stage has completed."""


def run_from_files(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None = None,
    stages: Iterable[Stage] = tuple(Stage),
    base_dimensions: Star | None = None,
    on_violation: OnViolation = OnViolation.SET_ASIDE,
    other_date_formats: Sequence[str] = (),
    audit_files: bool = False,
) -> Warehouse:
    """Reset the star schema, stage the files, load dimensions and claims, reconcile, and publish the eight reports.

    Dimensions are seeded from `base_dimensions`, or start empty, and new members are inserted from the folder's
    dimension files. All requested stages run in one transaction, so a failed run leaves the existing star schema
    unchanged. Omit `Stage.RESET` to load another export incrementally. `other_date_formats` lists additional accepted
    claim date formats, such as `MM/dd/yyyy`, and `audit_files` adds a table of line counts by file and outcome.
    """
    warehouse = Warehouse(spark, output_folder)
    stages = list(stages)
    if Stage.STAGE in stages:
        staging.source_paths(spark, input_folder)

    def load_staged_data() -> None:
        staged_dimensions = [
            dim
            for dim in DIMENSIONS
            if warehouse.folders(staging.staging_table_name(dim))
        ]
        staged = {
            dim: staging.read_staged_rows(warehouse, dim) for dim in staged_dimensions
        }
        new_members = dimensions.load_dimensions(warehouse, staged)
        claims = warehouse.read(staging.staging_table_name(RAW_CLAIMS)).drop(
            *([] if audit_files else ["file_name"])
        )
        loading.load_export(
            warehouse,
            claims,
            on_violation,
            audited=True,
            other_date_formats=other_date_formats,
        )
        warehouse.drop(file_audit.FILE_AUDIT, file_audit.STAGING_COUNTS)
        if audit_files:
            file_audit.write_file_audit(warehouse, input_folder, new_members)

    stage_handlers = {
        Stage.RESET: lambda: _reset_star(warehouse, base_dimensions),
        Stage.STAGE: lambda: staging.stage_files(warehouse, input_folder),
        Stage.LOAD: load_staged_data,
        Stage.PUBLISH: lambda: reports.publish(Star(warehouse.read), warehouse),
    }
    with warehouse.transaction():
        for stage in stages:
            stage_index = list(Stage).index(stage)
            if stage_index > warehouse.mark(FINISHED_STAGE, -1) + 1:
                raise StageOrderError(
                    f"stage '{stage}' needs stage '{list(Stage)[stage_index - 1]}' to finish first"
                )
            stage_handlers[stage]()
            warehouse.set_mark(FINISHED_STAGE, stage_index)
            logger.info("finished stage '%s' in %s", stage, warehouse.root)
    return warehouse


def _reset_star(warehouse: Warehouse, base_dimensions: Star | None) -> None:
    facts.create_fact(warehouse)
    if base_dimensions is None:
        dimensions.reset_dimensions(warehouse)
    else:
        facts.copy_dimensions(base_dimensions, warehouse)

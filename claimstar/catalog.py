"""Registry mapping job names to job functions."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from claimstar.jobs import (
    analysis,
    audits,
    cleaning,
    dashboard,
    dimensions,
    loading,
    measures,
    models,
    reports,
    staging,
    streams,
)

JOB_MODULES = (
    staging,
    cleaning,
    dimensions,
    loading,
    audits,
    reports,
    measures,
    dashboard,
    analysis,
    streams,
    models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def writes_tables(job: Callable[..., DataFrame]) -> bool:
    """Return whether a job writes to a warehouse, as indicated by an `output` parameter."""
    return "output" in inspect.signature(job).parameters

"""Tests for behaviour shared by the corpus jobs: query plans, scratch cleanup and the CLI."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from claimstar.llm.__main__ import JOBS, main
from claimstar.sources.scratch import SHUFFLE_CLEANUP_SETTING, get_scratch_root
from tests.support import get_physical_plan, written_plans

JVM_ONLY_JOBS = [
    "balanced_shards",
    "url_verdicts",
    "quality_verdicts",
    "secret_findings",
    "benchmark_contamination",
]


@pytest.mark.parametrize("name", JVM_ONLY_JOBS)
def test_plans_have_no_python_operators_or_cross_joins(spark, small_tables, name):
    with written_plans(spark) as plans:
        plans.append(get_physical_plan(JOBS[name](spark, small_tables)))
    assert len(plans) > 1 and not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_multi_step_job_cleans_up_intermediate_data(spark, small_tables):
    scratch_dir = Path(urlparse(get_scratch_root(spark)).path)
    paths_before = set(scratch_dir.glob("*"))
    JOBS["near_duplicates"](spark, small_tables)
    assert [
        path.name.partition("-")[0]
        for path in set(scratch_dir.glob("*")) - paths_before
    ] == ["near_duplicate_classes"]
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None


def test_cli_writes_ledger_and_saves_result(spark, small_tables, tmp_path):
    main(
        [
            "secret_findings",
            "--tables",
            small_tables,
            "--output",
            f"{tmp_path}/ledger",
            "--save",
            f"{tmp_path}/found",
        ]
    )
    assert (tmp_path / "ledger/secret_scan_ledger").is_dir()
    assert not spark.read.parquet(f"{tmp_path}/found").where("n_hex > 0").isEmpty()

"""Test the physical plan properties that performance at scale depends on."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from claimstar.catalog import JOBS
from claimstar.model.star import Star
from claimstar.plans import cleaning, facts, loading, reports
from claimstar.schema import RAW_CLAIMS
from claimstar.sources.tables import read_table
from tests.builders import make_star
from tests.support import get_physical_plan, find_table_scans, settings, written_plans

SINGLE_SCAN_JOBS = [
    *reports.PUBLISHED_REPORTS,
    *(
        "evaluate_measures",
        "sliced_measures",
        "denial_rate_prior_period",
        "executive_summary",
        "star_join",
    ),
    *(
        "scrub_rule_candidates",
        "rolling_denial_rate",
        "receivables_balance",
        "approx_denied_patients",
    ),
    *("denial_development", "revenue_waterfall"),
]


def find_fact_scans(plan):
    return find_table_scans("fact_claims", plan)


@pytest.mark.parametrize("name", SINGLE_SCAN_JOBS)
def test_job_scans_fact_once_without_python_udfs_or_cross_joins(
    spark, small_tables, name
):
    plan = get_physical_plan(JOBS[name](spark, small_tables))
    assert len(find_fact_scans(plan)) == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name, scans",
    [("publish_reports", 1), ("provider_procedure_detail", 1), ("denial_recovery", 2)],
)
def test_multi_step_jobs_avoid_redundant_fact_scans(spark, small_tables, name, scans):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), written_plans(
        spark
    ) as plans:
        result = JOBS[name](spark, small_tables)
    assert (
        len(find_table_scans("fact_claims", *plans, get_physical_plan(result))) == scans
    )


def test_skewed_provider_join_is_salted_when_aggregating_by_patient(
    spark, nothing_broadcast
):
    star = make_star(
        spark,
        [
            {"patient_id": patient_id, "provider_id": 1 + (patient_id < 5)}
            for patient_id in range(50)
        ],
    )
    totals = star.totals(["patient_id", "specialty"], ["claims"])
    assert re.search(
        r"SortMergeJoin \[provider_id#\w+, _salt", get_physical_plan(totals)
    )
    assert totals.where("claims = 1").count() == 50


def test_report_scan_uses_column_pruning_and_predicate_pushdown(spark, small_tables):
    [scan] = find_fact_scans(
        get_physical_plan(JOBS["denied_dollars_by_category"](spark, small_tables))
    )
    assert (
        "ReadSchema: struct<denial_code:string,billed_amount:decimal(10,2),is_denied:int>"
        in scan
    )
    assert "EqualTo(is_denied,1)" in scan


@pytest.mark.parametrize(
    "name", ["denial_rate_by_provider", "provider_rate_min_volume"]
)
def test_claims_are_aggregated_before_joining_large_dimension(
    spark, small_tables, nothing_broadcast, name
):
    plan_above_scan = get_physical_plan(JOBS[name](spark, small_tables)).partition(
        "/fact_claims"
    )[0]
    assert plan_above_scan.rindex("partial_sum") > plan_above_scan.rindex("Exchange")
    assert "SortMergeJoin" in plan_above_scan


def test_dimension_is_broadcast_only_below_size_threshold(
    spark, small_tables, nothing_broadcast
):
    get_claims = Star.from_folder(spark, small_tables).claims
    assert "SortMergeJoin [provider_id" in get_physical_plan(get_claims(["specialty"]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert "BroadcastHashJoin [provider_id" in get_physical_plan(
            get_claims(["specialty"])
        )


def test_load_shuffles_claims_once_even_with_too_many_providers_to_broadcast(
    spark, small_tables
):
    raw_claims = read_table(spark, small_tables, RAW_CLAIMS)
    base_star = Star.from_folder(spark, small_tables)
    providers = spark.range(7_000_000_000, 7_000_100_000).toDF("provider_id")
    star = Star(
        lambda name: providers if name == "dim_provider" else base_star.read(name)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            facts.validate_claims(
                loading.mark_loaded(cleaning.deduplicate(raw_claims), star.claims()),
                star,
            )
        )
    plan_above_scan = plan.partition("/raw_claims")[0]
    assert plan_above_scan.count("Exchange") == 1
    assert plan_above_scan.index("partial_min") > plan_above_scan.index("Exchange")


def test_fact_layout_sorts_by_denial_flag_and_enables_partition_pruning(
    spark, small_tables, warehouse
):
    facts.copy_star(Star.from_folder(spark, small_tables), warehouse)
    denial_flags = pq.read_table(
        next(Path(warehouse.root).glob("fact_claims/*/*2021-03-01/*.parquet"))
    )["is_denied"]
    assert denial_flags.to_pylist() == sorted(denial_flags.to_pylist())

    sliced_star = Star(warehouse.read).sliced({"year": [2021], "quarter": [2]})
    [scan] = find_fact_scans(
        get_physical_plan(reports.denial_rate_by_payer(sliced_star))
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*>= 2021-04-01[^\]]*<= 2021-06-30", scan
    )

"""Test report ordering, tie handling and thresholds, and the dashboard audits."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from claimstar.catalog import JOBS
from claimstar.model.calendar import build_calendar
from claimstar.plans import dashboard, measure_audit, rebills, reports
from claimstar.plans.facts import ConstraintError
from claimstar.schema import DIM_DATE, DIM_PAYER, DIMENSIONS
from tests.builders import DIMENSION_ROWS, make_star
from tests.support import collect_sorted_rows

DENIED = {"claim_status": "Denied"}

SORT_KEYS = {
    "denial_rate_by_payer": lambda row: -row.denial_rate_pct,
    "denial_rate_by_provider": lambda row: -row.denial_rate_pct,
    "denial_rate_by_procedure": lambda row: -row.denial_rate_pct,
    "denial_rate_monthly": lambda row: (row.year, row.month),
    "denial_reasons_by_payer": lambda row: (row.payer_name, -row.denial_count),
    "denied_dollars_by_category": lambda row: -row.total_billed_denied,
    "top_denial_category_by_payer": lambda row: -row.denial_count,
}


@pytest.mark.parametrize("name", SORT_KEYS)
def test_report_order(spark, small_tables, name):
    rows = JOBS[name](spark, small_tables).collect()
    assert len(rows) > 1
    assert rows == sorted(rows, key=SORT_KEYS[name])


def test_payment_aging_sorts_buckets_by_age_and_omits_empty_buckets(spark):
    paid_dates = [date(2021, 12, 1) + timedelta(lag) for lag in (-2, 0, 5, 6, 100, 101)]
    claims = [
        {"claim_status": "Paid", "paid_date": day, "paid_amount": 1}
        for day in paid_dates
    ]
    star = make_star(spark, [*claims, {"claim_status": "Paid"}, {"paid_amount": 7}])
    assert reports.payment_aging(star, bounds=(5, 10, 20, 100)).collect() == [
        ("0-5 days", 3, 3),
        ("6-10 days", 1, 1),
        ("21-100 days", 1, 1),
        ("101+ days", 2, 1),
    ]


def test_providers_with_same_name_are_grouped_before_volume_threshold(spark):
    star = make_star(
        spark,
        [{"provider_id": 1}] * 49
        + [{"provider_id": 3, **DENIED}]
        + [{"provider_id": 2}] * 49,
    )
    assert collect_sorted_rows(reports.denial_rate_by_provider(star)) == [
        ("Ash", "Heart", 50, 1, Decimal("2.00"))
    ]


def test_top_denial_category_keeps_ties_and_counts_denials_without_code(spark):
    star = make_star(
        spark,
        [
            {**DENIED, "denial_code": "R1"},
            DENIED,
            {"denial_code": "R2"},
            {"payer_id": 2},
        ],
    )
    assert collect_sorted_rows(reports.top_denial_category_by_payer(star)) == [
        ("Alder", "Coding", 1),
        ("Alder", "Not Denied", 1),
    ]


def test_republishing_overwrites_reports(spark, warehouse):
    reports.publish(make_star(spark, [DENIED, DENIED]), warehouse)
    reports.publish(make_star(spark, [{}]), warehouse)
    summary = {
        report: counts
        for report, *counts in collect_sorted_rows(reports.published_summary(warehouse))
    }
    assert summary["denial_rate_by_payer"] == [1, 1]
    assert summary["denial_reasons_by_payer"] == [0, 0]


def test_reconciliation_lists_mismatched_missing_and_extra_report_rows(
    spark, warehouse
):
    star = make_star(
        spark,
        [
            DENIED,
            *[{}] * 31,
            {"payer_id": 2},
            {"payer_id": 3, "service_date": "2021-04-01"},
        ],
    )
    published = {
        name: reports.PUBLISHED_REPORTS[name][0](star) for name in measure_audit.CHECKS
    }
    published["denial_rate_by_payer"] = published["denial_rate_by_payer"].replace(
        "Birch", "Beech"
    )
    published["denied_dollars_by_category"] = published[
        "denied_dollars_by_category"
    ].withColumn("total_billed_denied", expr("total_billed_denied + 0.01"))
    reconciliation_df = measure_audit.reconcile_measures(star, warehouse, published)
    assert collect_sorted_rows(reconciliation_df.where("mismatches > 0")) == [
        ("denial_rate_by_payer", 3, 2),
        ("denied_dollars_by_category", 1, 1),
    ]
    assert collect_sorted_rows(
        warehouse.read(measure_audit.MISMATCHES).select("measure_value", "report_value")
    ) == [
        ("0.0", None),
        ("100.00", "100.01"),
        (None, "0.00"),
    ]


def test_refresh_model_writes_star_reports_calendar_gaps_and_rejects_duplicate_keys(
    spark, warehouse
):
    date_rows = DIMENSION_ROWS[DIM_DATE]
    dashboard.refresh_model(
        make_star(spark, [{}], dim_date=date_rows[:3] + date_rows[4:]), warehouse
    )
    assert warehouse.mark(dashboard.CALENDAR_GAPS) == {
        "days": 1,
        "first": "2020-01-04",
        "last": "2020-01-04",
    }
    assert set(warehouse.table_names) == {
        "fact_claims",
        *(dimension.name for dimension in DIMENSIONS),
        dashboard.PAYER_MEASURES,
    }

    with pytest.raises(ConstraintError, match="dim_payer"):
        dashboard.refresh_model(
            make_star(spark, dim_payer=DIMENSION_ROWS[DIM_PAYER] * 2), warehouse
        )
    assert warehouse.read("fact_claims").count() == 1


def test_rebill_clusters_include_transitively_matched_claims(spark):
    first = {
        "provider_id": 1,
        "cpt_code": "A",
        "billed_amount": 10,
        "submitted_date": "2021-04-04",
    }
    second = first | {"provider_id": 2, "submitted_date": "2021-04-03"}
    third = second | {"cpt_code": "B"}
    fourth = third | {"billed_amount": 20, "submitted_date": "2021-04-01"}
    unrelated_claims = [
        first | {"patient_id": "P2"},
        first | {"cpt_code": "C", "billed_amount": 30},
    ]
    clusters = rebills.rebill_clusters(
        make_star(spark, [*unrelated_claims, first, second, third, fourth]).claims()
    )
    expected_attempts = {"C3": 4, "C4": 2, "C5": 3, "C6": 1}
    assert collect_sorted_rows(clusters) == [
        (claim_id, "Pending", 3, 4, attempt)
        for claim_id, attempt in expected_attempts.items()
    ]


def test_build_calendar_supports_arbitrary_date_ranges(spark):
    assert collect_sorted_rows(
        build_calendar(spark, date(2020, 2, 28), date(2020, 3, 1))
    ) == [
        (date(2020, 2, 28), 28, 2, "February", 1, 2020, "Friday", 0),
        (date(2020, 2, 29), 29, 2, "February", 1, 2020, "Saturday", 1),
        (date(2020, 3, 1), 1, 3, "March", 1, 2020, "Sunday", 1),
    ]
    assert build_calendar(spark, date(2020, 3, 1), date(2020, 2, 28)).isEmpty()

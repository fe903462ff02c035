"""Tests for the side outputs of loads, their idempotency, and recovery after an interruption."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from claimstar.plans import batches, dimensions, facts, feed, loading, summaries
from claimstar.plans.loading import OnViolation, StageCounts
from claimstar.schema import DIM_PAYER
from claimstar.sources.tables import create_arrow_dataframe
from claimstar.sources.warehouse import Warehouse
from claimstar.streaming.claims import fact_load
from claimstar.streaming.runner import read_feed
from tests import builders
from tests.builders import (
    make_raw_claims_df,
    make_feed_record,
    make_raw_claim,
    make_star,
)
from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_keys_are_consecutive,
    collect_sorted_rows,
    find_table_scans,
    settings,
    stop_before_commit,
    written_plans,
)

MIXED_CLAIMS = [
    make_raw_claim("C1", claim_status="Paid", service_date="2020-01-01"),
    make_raw_claim("N1"),
    make_raw_claim(" N1"),
    make_raw_claim("N2", service_date=None, billed_amount="abc"),
    make_raw_claim("N3", submitted_date=""),
    make_raw_claim("N4", payer_id="99"),
]


@pytest.fixture
def loaded(spark, warehouse):
    """Seed a warehouse with pending claims C1 (March service date) and C2 (June service date)."""
    return facts.seed_if_missing(
        warehouse, make_star(spark, [{}, {"service_date": "2021-06-01"}])
    )


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def stored(warehouse, *columns):
    return collect_sorted_rows(
        facts.read_fact(reopen_warehouse(warehouse)).select("claim_id", *columns)
    )


def read_rejection_reasons(warehouse, table, key="claim_id"):
    return collect_sorted_rows(
        reopen_warehouse(warehouse).read(table).select(key, "rejection_reason")
    )


def test_retrying_interrupted_load_inserts_each_claim_exactly_once(spark, loaded):
    raw_df = make_raw_claims_df(spark, *MIXED_CLAIMS)
    logged_at = datetime(2022, 1, 1, 12)
    with stop_before_commit(1):
        loading.load_export(loaded, raw_df)
    assert stored(loaded) == [("C1",), ("C2",)]

    assert loading.load_export(reopen_warehouse(loaded), raw_df) == StageCounts(
        6, 5, 1, 3, 1, inserted=1
    )
    assert (
        loading.load_export(
            reopen_warehouse(loaded), raw_df, audited=True, logged_at=logged_at
        ).inserted
        == 0
    )
    assert stored(loaded, "claim_key", "claim_status") == [
        ("C1", 1, "Pending"),
        ("C2", 2, "Pending"),
        ("N1", 3, "Pending"),
    ]
    quarantine_df = reopen_warehouse(loaded).read(loading.QUARANTINE_LOG)
    assert collect_sorted_rows(quarantine_df) == [
        ("N2", "Missing or unparseable service_date", logged_at)
    ]
    assert read_rejection_reasons(loaded, loading.SET_ASIDE) == [
        ("N3", "Missing or unparseable submitted_date"),
        ("N4", "Unknown payer_id"),
    ]
    assert collect_sorted_rows(loading.reconcile(reopen_warehouse(loaded), raw_df)) == [
        (6, 5, 3, 1, 1, 1, 1)
    ]
    assert collect_sorted_rows(
        reopen_warehouse(loaded).read(loading.RECONCILIATION)
    ) == [(6, 5, 2, 1, 2, 1, 1)]


def test_constraint_violation_aborts_rebuild_and_preserves_existing_star(spark, loaded):
    with pytest.raises(facts.ConstraintError, match="N4.*Unknown payer_id"):
        loading.rebuild_star(
            loaded,
            make_raw_claims_df(spark, *MIXED_CLAIMS),
            make_star(spark),
            OnViolation.FAIL,
        )
    assert stored(loaded) == [("C1",), ("C2",)]
    assert loading.QUARANTINE_LOG not in reopen_warehouse(loaded)


def test_audited_load_is_not_committed_on_row_count_mismatch(
    spark, loaded, monkeypatch
):
    write_claims = facts.write_claims
    monkeypatch.setattr(
        facts,
        "write_claims",
        lambda warehouse, claims: write_claims(warehouse, claims.limit(1)),
    )
    with pytest.raises(
        facts.ConstraintError, match="2 claims came in, but 1 were written"
    ):
        loading.load_export(
            loaded,
            make_raw_claims_df(spark, make_raw_claim("N1"), make_raw_claim("N2")),
            audited=True,
        )
    assert stored(loaded) == [("C1",), ("C2",)]


def test_batches_load_atomically_and_resume_after_interruption(spark, loaded):
    feed_df = builders.feed(
        spark,
        make_feed_record(1, 1, 0, "A"),
        make_feed_record(2, 1, 0, "C1", payer_id="99"),
        make_feed_record(3, 2, 0, "B"),
        make_feed_record(4, 2, 0, None),
        make_feed_record(5, 2, 0, "Z", billed_amount="0"),
        make_feed_record(6, 10, 0, "A", claim_status="Paid"),
        make_feed_record(7, 10, 0, "B", claim_status="Paid"),
    )
    with stop_before_commit(3):
        batches.load_batches(loaded, feed_df)
    assert len(collect_sorted_rows(batches.batch_counts(reopen_warehouse(loaded)))) == 2

    for _ in range(2):
        batches.load_batches(reopen_warehouse(loaded), feed_df)
    assert collect_sorted_rows(batches.batch_counts(reopen_warehouse(loaded))) == [
        (1, 2, 2, 0, 2, 0, 1, 3),
        (2, 3, 3, 1, 2, 1, 0, 3),
        (10, 2, 2, 0, 2, 0, 1, 4),
    ]
    assert stored(loaded, "claim_key", "claim_status")[:2] == [
        ("A", 3, "Pending"),
        ("B", 4, "Paid"),
    ]
    assert read_rejection_reasons(loaded, batches.BATCH_LOG, "batch_no") == [
        (2, "Non-positive billed_amount")
    ]
    assert read_rejection_reasons(loaded, batches.BATCH_SET_ASIDE, "batch_no") == [
        (2, "Missing claim_id")
    ]


def test_merge_rewrites_only_affected_partitions_and_ignores_stale_versions(
    spark, loaded
):
    records = [
        make_feed_record(1, 1, 5, "C1", claim_status="Paid", service_date="2021-04-01"),
        make_feed_record(2, 1, 9, "C1", claim_status="Lost"),
        make_feed_record(3, 1, 5, "N1"),
    ]
    june_files = {
        path for path in loaded.read(facts.FACT).inputFiles() if "2021-06" in path
    }
    with stop_before_commit(1):
        feed.merge_latest_versions(loaded, builders.feed(spark, *records))

    merge_result = feed.merge_latest_versions(
        reopen_warehouse(loaded), builders.feed(spark, *records, *records)
    )
    assert collect_sorted_rows(merge_result.changed.select("claim_id", "action")) == [
        ("C1", "updated"),
        ("N1", "inserted"),
    ]
    late_record = make_feed_record(4, 2, 1, "C1", claim_status="Denied")
    assert feed.merge_latest_versions(
        reopen_warehouse(loaded), builders.feed(spark, *records[1:], late_record)
    ).changed.isEmpty()

    assert stored(loaded, "claim_key", "claim_status", "service_date") == [
        ("C1", 1, "Paid", date(2021, 4, 1)),
        ("C2", 2, "Pending", date(2021, 6, 1)),
        ("N1", 3, "Pending", date(2021, 3, 1)),
    ]
    assert june_files and june_files < set(
        reopen_warehouse(loaded).read(facts.FACT).inputFiles()
    )
    assert read_rejection_reasons(loaded, feed.QUARANTINED_RECORDS, "record_id") == [
        (2, "Unrecognized claim_status")
    ]


def test_merge_rewrites_only_changed_files_without_shuffling_their_rows(
    spark, warehouse, nothing_broadcast
):
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        facts.seed_if_missing(warehouse, make_star(spark, [{}] * 8))
    original_files = set(warehouse.read(facts.FACT).inputFiles())
    updates_df = builders.feed(
        spark,
        *(
            make_feed_record(key, 1, 0, f"C{key}", claim_status="Paid")
            for key in (1, 8)
        ),
    )
    with written_plans(spark) as plans:
        merge_result = feed.merge_latest_versions(
            warehouse, updates_df, keys_per_wave=1
        )

    assert (
        len(original_files) == 4
        and len(
            original_files
            & set(reopen_warehouse(warehouse).read(facts.FACT).inputFiles())
        )
        == 2
    )
    statuses = ["Paid", *["Pending"] * 6, "Paid"]
    assert stored(warehouse, "claim_status") == [
        (f"C{key}", status) for key, status in enumerate(statuses, 1)
    ]
    assert merge_result.unchanged.count() == 6
    comparison_plan, *rewrite_plans = [plan for plan in plans if "/fact_claims" in plan]
    assert (
        "AS stored#"
        in comparison_plan.partition("/fact_claims")[0].rpartition("Exchange")[2]
    )
    assert len(rewrite_plans) == 2 and not any(
        "Exchange" in plan.partition("/fact_claims")[0] for plan in rewrite_plans
    )


def test_validation_preserves_duplicates_with_and_without_broadcast_joins(spark):
    raw_df = make_raw_claims_df(spark, *MIXED_CLAIMS * 3)
    broadcast_result = collect_sorted_rows(
        facts.validate_claims(raw_df, make_star(spark))
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert (
            collect_sorted_rows(facts.validate_claims(raw_df, make_star(spark)))
            == broadcast_result
        )
    assert len(broadcast_result) == 3 * len(MIXED_CLAIMS)


def test_claim_id_index_stays_in_sync_across_load_types(spark, loaded):
    facts.enable_claim_id_index(loaded)
    loading.load_export(
        loaded, make_raw_claims_df(spark, make_raw_claim("C1"), make_raw_claim("N1"))
    )
    feed.merge_latest_versions(
        loaded, builders.feed(spark, make_feed_record(1, 1, 0, "N2"))
    )
    feed.insert_first_versions(
        loaded,
        builders.feed(spark, *(make_feed_record(n, 1, 0, f"N{n}") for n in (1, 2, 3))),
    )
    expected = [("C1",), ("C2",), ("N1",), ("N2",), ("N3",)]
    assert (
        stored(loaded)
        == collect_sorted_rows(loaded.read(facts.CLAIM_IDS.name).select("claim_id"))
        == expected
    )


def test_large_id_lookup_scans_buckets_in_multiple_passes(spark, warehouse):
    facts.seed_if_missing(warehouse, make_star(spark, [{}] * 100))
    incoming_df = make_raw_claims_df(
        spark, *(make_raw_claim(f"C{number}") for number in range(91, 200))
    )
    with written_plans(spark) as plans:
        existing_ids_df = facts.find_existing_ids(
            warehouse, incoming_df, bytes_per_pass=1500
        )
    assert collect_sorted_rows(existing_ids_df) == sorted(
        (f"C{number}",) for number in range(91, 101)
    )
    index_scans = find_table_scans("claim_ids", *plans)
    assert len(index_scans) > 1 and all(
        "PartitionFilters: [bucket" in scan for scan in index_scans
    )


def stream_in(warehouse, records):
    records.write.mode("ignore").parquet(f"{warehouse.root}-feed")
    fact_load(
        read_feed(warehouse.spark, f"{warehouse.root}-feed"), warehouse
    ).catch_up()


@pytest.mark.parametrize(
    "apply", [batches.load_batches, feed.merge_latest_versions, stream_in]
)
def test_feed_can_be_replayed_after_fact_table_is_replaced(spark, warehouse, apply):
    for _ in range(2):
        facts.copy_star(make_star(spark, [{}]), warehouse)
        apply(warehouse, builders.feed(spark, make_feed_record(1, 1, 0, "N1")))
        assert stored(warehouse, "claim_key") == [("C1", 1), ("N1", 2)]


def test_claims_released_from_quarantine_can_be_loaded(spark, loaded):
    quarantine_df = create_arrow_dataframe(
        spark,
        [("A", "bad"), ("B", "bad"), ("", "bad")],
        "claim_id string, rejection_reason string",
    )
    feed_df = builders.feed(
        spark,
        make_feed_record(1, 1, 1, "A", cpt_code="unknown"),
        make_feed_record(3, 1, 2, "A", billed_amount="3"),
        make_feed_record(2, 2, 2, " A", billed_amount="2"),
        make_feed_record(4, 1, 1, ""),
    )
    feed.replay_quarantine(loaded, quarantine_df, feed_df, make_star(spark))
    facts.append_claims(loaded, loaded.read(feed.RELEASED_CLAIMS))
    assert read_rejection_reasons(loaded, loading.QUARANTINE_LOG) == [
        ("", "bad"),
        ("B", "bad"),
    ]
    assert ("A", Decimal("2.00")) in stored(loaded, "billed_amount")
    assert_keys_are_consecutive(facts.read_fact(loaded), after=0)


def test_monthly_summary_updates_per_batch_and_resumes_after_interruption(
    spark, warehouse
):
    star = make_star(spark, [{}])
    feed_df = builders.feed(
        spark,
        make_feed_record(1, 1, 5, "C1", claim_status="Denied", payer_id="2"),
        make_feed_record(2, 2, 1, "C1", claim_status="Voided"),
        make_feed_record(
            3, 2, 1, "N1", claim_status="Paid", payer_id="2", paid_amount="60"
        ),
    )
    with stop_before_commit(3):
        summaries.refresh_monthly_summary(warehouse, star, feed_df)
    assert collect_sorted_rows(reopen_warehouse(warehouse).read("monthly_summary")) == [
        (2, date(2021, 3, 1), 1, 1, 0, 100, 0)
    ]

    for _ in range(2):
        summaries.refresh_monthly_summary(reopen_warehouse(warehouse), star, feed_df)
    assert collect_sorted_rows(reopen_warehouse(warehouse).read("monthly_summary")) == [
        (2, date(2021, 3, 1), 2, 1, 0, 100, 60)
    ]


STAGED_PAYERS = [
    (1, "Renamed", "Private"),
    (4, "New", "Private"),
    (5, "Twice", "A"),
    (5, "Twice", "A"),
    (6, None, "A"),
]


def test_dimension_insert_logs_rejected_rows_and_does_not_update_existing_rows(
    spark, loaded
):
    staged_df = create_arrow_dataframe(spark, STAGED_PAYERS, DIM_PAYER.schema)
    assert collect_sorted_rows(
        dimensions.insert_missing(loaded, DIM_PAYER, staged_df)
    ) == [(4, "New", "Private")]
    assert dimensions.insert_missing(loaded, DIM_PAYER, staged_df).isEmpty()
    assert collect_sorted_rows(loaded.read("dim_payer")) == [
        *builders.DIMENSION_ROWS[DIM_PAYER],
        (4, "New", "Private"),
    ]
    assert read_rejection_reasons(loaded, "dim_payer_set_aside", "copies") == [
        (1, "Missing payer_name"),
        (2, "Repeated payer_id"),
    ]


def test_dimension_upsert_is_idempotent(spark, loaded):
    staged_df = create_arrow_dataframe(spark, STAGED_PAYERS, DIM_PAYER.schema)
    changes_df = dimensions.upsert(loaded, DIM_PAYER, staged_df)
    assert collect_sorted_rows(changes_df.select("payer_id", "action")) == [
        (1, "updated"),
        (4, "inserted"),
        (5, "inserted"),
    ]
    assert dimensions.upsert(loaded, DIM_PAYER, staged_df).isEmpty()
    assert [row[1] for row in collect_sorted_rows(loaded.read("dim_payer"))] == [
        "Renamed",
        "Birch",
        "Cedar",
        "New",
        "Twice",
    ]
    assert read_rejection_reasons(loaded, "dim_payer_set_aside", "payer_id") == [
        (6, "Missing payer_name")
    ]

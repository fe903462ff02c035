"""Test the streaming jobs across multiple feed deliveries, with crashes and restarts in between."""

import os
import re
import time
from datetime import date

import pytest

from claimstar.catalog import JOBS
from claimstar.plans import facts
from claimstar.plans.feed import QUARANTINED_RECORDS
from claimstar.schema import CLAIM_FEED
from claimstar.sources.warehouse import Warehouse
from claimstar.streaming import claims, monitors
from claimstar.streaming.runner import StreamingJob, read_feed
from tests.builders import make_feed_record, make_star
from tests.expectations import check_result
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import (
    SimulatedCrash,
    collect_sorted_rows,
    find_table_scans,
    settings,
    stop_before_commit,
    write_table,
    written_plans,
)

ORDER_INDEPENDENT_JOBS = [
    "stream_claim_status",
    "stream_overdue_claims",
    "stream_denial_rate",
    "stream_quality_windows",
    "stream_denial_alerts",
]


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class FeedDirectory:
    def __init__(self, folder):
        self.path = folder / f"{CLAIM_FEED.name}.parquet"
        self.path.mkdir()

    def deliver(self, *records):
        write_table(
            self.path / f"{len(list(self.path.iterdir()))}.parquet", CLAIM_FEED, records
        )

    def stream(self, spark):
        return read_feed(spark, str(self.path))


@pytest.fixture
def inbox(tmp_path):
    return FeedDirectory(tmp_path)


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS)
def test_results_are_unaffected_by_arrival_order_duplicates_and_restarts(
    spark, tmp_path, inbox, name
):
    tables = make_edge_case_tables()
    newest_first = sorted(
        tables.pop(CLAIM_FEED), key=lambda record: record[2], reverse=True
    )
    input_dir = write_tables(tmp_path, tables)
    output_dir = str(tmp_path / "warehouse")

    inbox.deliver(*newest_first[:700])
    JOBS[name](spark, input_dir, output_dir)
    inbox.deliver(*newest_first[600:-20])
    with stop_before_commit(1):
        JOBS[name](spark, input_dir, output_dir)
    inbox.deliver(*newest_first[-20:], *newest_first[:5])
    check_result(name, JOBS[name](spark, input_dir, output_dir), input_dir)


def test_committed_micro_batch_is_not_reapplied(spark, warehouse, inbox, monkeypatch):
    def make_job():
        reopened_warehouse = Warehouse(spark, warehouse.root)
        deduplicated_df = inbox.stream(spark).select("record_id").dropDuplicates()
        return StreamingJob(
            "copy",
            reopened_warehouse,
            deduplicated_df,
            lambda batch_df: reopened_warehouse.append("records", batch_df),
        )

    original_apply_once = StreamingJob._apply_once

    def crash_after_commit(*args):
        original_apply_once(*args)
        raise SimulatedCrash("killed before Spark noted the micro-batch")

    inbox.deliver(make_feed_record(1, 1, 0, "A"))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="killed before Spark"
    ):
        patch.setattr(StreamingJob, "_apply_once", crash_after_commit)
        make_job().catch_up()
    inbox.deliver(make_feed_record(1, 1, 0, "A"), make_feed_record(2, 1, 0, "B"))
    make_job().catch_up()
    assert collect_sorted_rows(make_job().warehouse.read("records")) == [(1,), (2,)]


def test_stream_processes_backlog_regardless_of_file_age(spark, warehouse, inbox):
    inbox.deliver(make_feed_record(1, 1, 0, "A", claim_status="Denied"))
    inbox.deliver(
        make_feed_record(2, 2, 1, "A", claim_status="Paid"),
        make_feed_record(3, 2, 1, "B", claim_status="Denied"),
    )
    rate_limited_feed = read_feed(spark, str(inbox.path), max_bytes_per_trigger=1)
    job = monitors.denial_rate(
        rate_limited_feed, warehouse, make_star(spark).read("dim_payer")
    )
    query = job.start(processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(
        progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    ) == [1, 2]
    assert collect_sorted_rows(warehouse.read(monitors.LIVE_DENIAL_RATE)) == [
        ("Alder", "Private", 2, 1, 50, 100)
    ]

    inbox.deliver(make_feed_record(4, 3, 2, "B", claim_status="Paid"))
    os.utime(inbox.path / "2.parquet", (0, time.time() - 400 * 86_400))
    job.catch_up()
    assert collect_sorted_rows(warehouse.read(monitors.LIVE_DENIAL_RATE)) == [
        ("Alder", "Private", 2, 0, 0, 0)
    ]


def test_records_are_partially_deduplicated_before_shuffle(spark, warehouse, inbox):
    inbox.deliver(
        *[make_feed_record(1, 1, 0, "A")] * 25_000, make_feed_record(2, 1, 0, "B")
    )
    query = monitors.quality_windows(inbox.stream(spark), warehouse).start(
        availableNow=True
    )
    query.awaitTermination()
    [dedup_operator] = [
        operator
        for operator in query.lastProgress.stateOperators
        if operator.operatorName == "dedupe"
    ]
    assert dedup_operator.customMetrics["numDroppedDuplicateRows"] < 10
    assert collect_sorted_rows(warehouse.read(monitors.DAILY_QUALITY)) == [
        (date(2022, 1, 1), "Accepted", 2, 200)
    ]


def test_claims_in_shared_state_buckets_are_retracted_individually(
    spark, warehouse, inbox
):
    job = monitors.denial_rate(
        inbox.stream(spark), warehouse, make_star(spark).read("dim_payer")
    )

    def ingest_and_count_state_updates(*records):
        inbox.deliver(*records)
        query = job.start(availableNow=True)
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsUpdated

    assert (
        ingest_and_count_state_updates(
            *(
                make_feed_record(n, 1, 1, f"C{n}", claim_status="Denied")
                for n in range(10_000)
            )
        )
        <= 4096
    )
    newer_record = make_feed_record(-1, 2, 2, "C7", claim_status="Paid")
    stale_record = make_feed_record(-2, 2, 1, "C8", claim_status="Paid")
    assert ingest_and_count_state_updates(newer_record, stale_record) == 1
    [report] = warehouse.read(monitors.LIVE_DENIAL_RATE).collect()
    assert (report.total_claims, report.denied_claims, report.total_denied_billed) == (
        10_000,
        9_999,
        999_900,
    )


def test_fact_load_resumes_and_quarantines_each_invalid_record_once(
    spark, warehouse, inbox
):
    facts.seed_if_missing(warehouse, make_star(spark, [{}]))
    invalid_record = make_feed_record(9, 1, 0, "A", payer_id="99")
    inbox.deliver(
        invalid_record,
        invalid_record,
        make_feed_record(8, 1, 0, "B"),
        make_feed_record(7, 1, 0, "C1", claim_status="Paid"),
    )
    claims.fact_load(inbox.stream(spark), warehouse).catch_up()
    inbox.deliver(
        invalid_record,
        make_feed_record(2, 2, 0, "A"),
        make_feed_record(1, 2, 0, "B", claim_status="Paid"),
    )
    with stop_before_commit(1):
        claims.fact_load(inbox.stream(spark), warehouse).catch_up()
    reopened_warehouse = Warehouse(spark, warehouse.root)
    claims.fact_load(inbox.stream(spark), reopened_warehouse).catch_up()
    assert collect_sorted_rows(
        facts.read_fact(reopened_warehouse).select(
            "claim_key", "claim_id", "claim_status"
        )
    ) == [
        (1, "C1", "Pending"),
        (2, "B", "Pending"),
        (3, "A", "Pending"),
    ]
    quarantined = reopened_warehouse.read(QUARANTINED_RECORDS).select(
        "record_id", "rejection_reason"
    )
    assert collect_sorted_rows(quarantined) == [(9, "Unknown payer_id")]


def test_late_arriving_decision_made_within_deadline_clears_overdue_flag(
    spark, warehouse, inbox
):
    job = claims.overdue_claims(inbox.stream(spark), warehouse)

    def ingest_and_get_overdue_ids(*records):
        inbox.deliver(*records)
        job.catch_up()
        return [
            row[0] for row in collect_sorted_rows(warehouse.read(claims.OVERDUE_CLAIMS))
        ]

    assert (
        ingest_and_get_overdue_ids(
            make_feed_record(1, 1, 0, "A"),
            make_feed_record(2, 1, 0, "B"),
            make_feed_record(3, 1, 45, "X"),
        )
        == []
    )
    assert ingest_and_get_overdue_ids(
        make_feed_record(4, 2, 46, "B", claim_status="Paid")
    ) == ["A", "B"]
    assert ingest_and_get_overdue_ids(
        make_feed_record(5, 3, 45, "A", claim_status="Denied")
    ) == ["B"]


def test_reopened_claim_uses_first_decision_after_becoming_pending(
    spark, warehouse, inbox
):
    job = claims.overdue_claims(inbox.stream(spark), warehouse)

    def ingest_and_get_days_pending(*versions):
        inbox.deliver(
            *(
                make_feed_record(day, 1, day, "A", claim_status=status)
                for day, status in versions
            )
        )
        job.catch_up()
        return [
            (row.decided_at - row.pending_since).days
            for row in warehouse.read(claims.OVERDUE_CLAIMS).collect()
        ]

    assert (
        ingest_and_get_days_pending((0, "Denied"), (70, "Denied"), (200, "Paid")) == []
    )
    assert ingest_and_get_days_pending((100, "Pending")) == [100]
    assert ingest_and_get_days_pending((40, "Pending")) == []
    assert ingest_and_get_days_pending((10, "Pending")) == [60]


def test_status_table_reflects_single_update_without_rewriting_base(
    spark, warehouse, inbox
):
    job = claims.claim_status(inbox.stream(spark), warehouse)
    inbox.deliver(*(make_feed_record(n, 1, n / 7000, f"C{n}") for n in range(5000)))
    job.catch_up()
    base_folders = warehouse.folders("claim_statuses_base")
    inbox.deliver(make_feed_record(-1, 2, 1, "C7", claim_status="Paid"))
    job.catch_up()
    Warehouse(spark, warehouse.root).create_views()
    counts = spark.sql("SELECT claim_status, count(*) FROM claim_statuses GROUP BY ALL")
    assert collect_sorted_rows(counts) == [("Paid", 1), ("Pending", 4999)]
    assert warehouse.folders("claim_statuses_base") == base_folders


@pytest.mark.parametrize(
    "build, searched",
    [
        (
            lambda feed, warehouse: monitors.denial_rate(
                feed, warehouse, warehouse.read("dim_payer")
            ),
            set(),
        ),
        (claims.overdue_claims, {"decision_times"}),
        (claims.fact_load, {"claim_ids"}),
    ],
    ids=["denial_rate", "overdue_claims", "fact_load"],
)
def test_single_claim_micro_batch_prunes_history_scans_to_one_bucket(
    spark, warehouse, inbox, build, searched
):
    job = build(
        inbox.stream(spark), facts.seed_if_missing(warehouse, make_star(spark, [{}]))
    )
    statuses = ["Denied", "Pending", "Pending"]
    inbox.deliver(
        *(
            make_feed_record(n, 1, n / 7000, f"N{n}", claim_status=statuses[n % 3])
            for n in range(6000)
        )
    )
    job.catch_up()
    inbox.deliver(
        make_feed_record(-1, 2, 2, "N0"),
        make_feed_record(-2, 2, 3, "N0", claim_status="Paid"),
    )
    history_tables = [
        name
        for name in warehouse.table_names
        if not name.startswith(("dim_", "payer_totals"))
    ]
    table_by_folder = {
        folder.lstrip("/"): name
        for name in history_tables
        for folder in warehouse.folders(name)
    }
    with written_plans(spark) as plans:
        job.catch_up()
    assert {
        name
        for folder, name in table_by_folder.items()
        if find_table_scans(folder, *plans)
    } == searched
    for name in searched:
        assert all(
            re.search(r"PartitionFilters: .*\(bucket#\d+ = \d+\)", scan)
            for scan in find_table_scans(name, *plans)
        )


def test_alert_requires_min_volume_baseline_and_rate_strictly_above_threshold(
    spark, warehouse, inbox
):
    baseline_statuses = ["Denied"] + ["Paid"] * 4
    baseline_claims = [
        {"payer_id": payer, "claim_status": status}
        for payer in (1, 2, 3)
        for status in baseline_statuses
    ]
    counts_by_payer = {1: (16, 50), 2: (15, 50), 3: (49, 49), 4: (50, 50)}
    records = [
        make_feed_record(
            100 * payer + n,
            1,
            2,
            None,
            payer_id=str(payer),
            claim_status="Denied" if n < denial_count else "Paid",
        )
        for payer, (denial_count, decision_count) in counts_by_payer.items()
        for n in range(decision_count)
    ]
    inbox.deliver(*records)
    monitors.denial_alerts(
        inbox.stream(spark), warehouse, make_star(spark, baseline_claims)
    ).catch_up()
    alerts = (
        warehouse.read(monitors.DENIAL_ALERTS)
        .where("is_alert")
        .select("payer_id", "window_start")
    )
    window_starts = [
        date(2021, 12, 13),
        date(2021, 12, 20),
        date(2021, 12, 27),
        date(2022, 1, 3),
    ]
    assert collect_sorted_rows(alerts) == [
        (1, window_start) for window_start in window_starts
    ]

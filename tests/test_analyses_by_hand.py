"""Test the analyses against hand-computed results for small sets of claims."""

from datetime import date
from decimal import Decimal

from claimstar.plans import priorities, receivables, trends
from tests.builders import feed, make_feed_record, notices, make_star
from tests.support import assert_same_rows, collect_sorted_rows

JANUARY, FEBRUARY, MARCH, APRIL = (date(2021, month, 1) for month in (1, 2, 3, 4))


def claim(status, submitted_date, billed=100, **overrides):
    dates = {"service_date": "2021-01-01", "submitted_date": submitted_date}
    return {**dates, "claim_status": status, "billed_amount": billed, **overrides}


def test_detects_underpayment_for_procedure_with_single_claim(spark):
    baseline_claims = [claim("Paid", "2021-01-02", paid_amount=70)] * 5
    star = make_star(
        spark,
        [
            claim("Paid", "2021-01-02", paid_amount=10, cpt_code="00200"),
            *baseline_claims,
        ],
    )
    # The payer's overall payment rate is 60%, so the procedure's expected rate is (10% + 5 * 60%) / 6.
    expected = ("C1", 1, "00200", 100, 10, Decimal("51.67"), Decimal("41.67"), 1, 6)
    assert collect_sorted_rows(receivables.underpaid_claims(star)) == [expected]


def test_monthly_balance_counts_covered_days_and_ends_at_as_of_date(spark):
    star = make_star(
        spark,
        [
            claim("Denied", "2021-01-10", 100),
            claim("Paid", "2021-01-20", 200, paid_date="9999-12-31"),
            claim("Voided", "2021-01-25", 100),
            claim("Pending", "2021-02-01", 600),
            claim("Paid", "2021-05-01", 50),
        ],
    )
    denial_notices = [
        (1, "2021-01-09"),
        (1, "2021-02-15"),
        (1, "2021-02-15"),
        (1, "2021-04-01"),
        (1, None),
    ]
    decisions = notices(
        spark, *denial_notices, (3, "2099-12-31"), (4, "2021-02-02"), (77, "2021-01-01")
    )
    assert_same_rows(
        receivables.monthly_balance(star, decisions, date(2021, 4, 10)).collect(),
        [
            (1, JANUARY, 400, 100, 300, 31 * 300 / 400),
            (1, FEBRUARY, 600, 100, 800, 59 * 800 / 1000),
            (1, MARCH, 0, 0, 800, 90 * 800 / 1000),
            (1, APRIL, 0, 0, 800, 69 * 800 / 600),
        ],
    )


def test_denials_accumulate_by_decision_date(spark):
    future_claim = claim("Denied", "2021-05-01")
    star = make_star(
        spark,
        [
            claim("Denied", "2021-02-10", 70),
            claim("Pending", "2021-02-11"),
            future_claim,
        ],
    )
    development = receivables.denial_development(
        star, notices(spark, (1, "2021-04-30")), date(2021, 4, 30)
    )
    assert [row[2:] for row in collect_sorted_rows(development)] == [
        (0, 0, 0, 0, 0, 0.0),
        (1, 2, 2, 0, 0, 0.0),
        (2, 2, 2, 0, 0, 0.0),
        (3, 2, 1, 1, 70, 0.5),
    ]


def test_revenue_waterfall_reconciles_to_billed_amount(spark):
    paid = claim("Paid", "2021-01-02", 100, allowed_amount=80, paid_amount=60)
    others = [
        claim("Denied", "2021-01-02", 30, paid_amount=5),
        claim("Voided", "2021-01-02", 7, payer_id=2),
    ]
    assert collect_sorted_rows(
        receivables.revenue_waterfall(make_star(spark, [paid, *others]))
    ) == [
        (1, 130, 30, 0, 0, 20, 20, 60, 5, 0.75),
        (2, 7, 0, 0, 7, 0, 0, 0, 0, None),
        (None, 137, 30, 0, 7, 20, 20, 60, 5, 0.75),
    ]


def test_days_in_status_are_measured_from_status_change(spark):
    history = {
        0: "Pending",
        19: "Pending",
        20: "Denied",
        21: "Denied",
        23: "Pending",
        33: "Denied",
        34: "Paid",
    }
    versions = feed(
        spark,
        *(
            make_feed_record(day, 1, day, "A", claim_status=status)
            for day, status in history.items()
        )
    )
    assert collect_sorted_rows(trends.status_transitions(versions)) == [
        ("Denied", "Paid", 1, 1.0, 1.0),
        ("Denied", "Pending", 1, 3.0, 3.0),
        ("Pending", "Denied", 2, 15.0, 20.0),
    ]


def test_filing_band_upper_bounds_are_inclusive(spark):
    on_time = [
        claim("Paid", "2021-01-01"),
        claim("Paid", "2021-01-08"),
        claim("Denied", "2021-01-08", 40),
    ]
    star = make_star(spark, [*on_time, claim("Denied", "2021-01-09", 25)])
    assert collect_sorted_rows(priorities.late_filing_impact(star)) == [
        (1, "0-7 days", 3, 1, Decimal("33.33"), 40),
        (1, "8-14 days", 1, 1, 100, 25),
    ]


def test_denial_rate_change_decomposes_into_rate_and_mix_effects(spark):
    denied_and_total = {
        (JANUARY, 1): (1, 2),
        (JANUARY, 2): (0, 2),
        (FEBRUARY, 1): (3, 3),
        (FEBRUARY, 2): (0, 1),
    }
    claims = [
        {
            "service_date": month,
            "payer_id": payer,
            "claim_status": "Denied" if i < denied else "Paid",
        }
        for (month, payer), (denied, total) in denied_and_total.items()
        for i in range(total)
    ]
    effects = trends.decompose_denial_rate_change(make_star(spark, claims)).select(
        "payer_name", "rate_effect", "mix_effect"
    )
    # The overall denial rate rose from 1/4 to 3/4. Alder's rate rose by 1/2 at a mean claim share of 5/8,
    # and its share rose by 1/4 at a mean rate of 3/4.
    assert collect_sorted_rows(effects) == [
        ("Alder", 5 / 16, 3 / 16),
        ("Birch", 0.0, 0.0),
    ]

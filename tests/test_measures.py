"""Test all measures across groupings and slicers against a plain Python reference on the edge-case tables."""

from calendar import monthrange
from datetime import date, timedelta
from functools import partial

import pytest

from claimstar import schema
from claimstar.functions.numbers import fraction
from claimstar.model.measures import (
    MEASURES,
    Measure,
    evaluate,
    evaluate_levels,
    rate_with_min_volume,
)
from claimstar.model.star import Star
from tests.builders import make_star
from tests.odd_tables import make_calendar_row, make_edge_case_tables, write_tables
from tests.support import assert_same_rows, collect_sorted_rows

DATE_ATTRIBUTES = set(schema.DIM_DATE.columns)
REASON_ATTRIBUTES = set(schema.DIM_DENIAL_REASON.columns)

TABLES = make_edge_case_tables() | {
    schema.DIM_DATE: [
        make_calendar_row(date(2020, 1, 1) + timedelta(days)) for days in range(1096)
    ]
}

FILTER_CONTEXTS = [
    ([], {}),
    ([], {"year": [1999]}),
    (["claim_status"], {"year": [2021], "month": [1]}),
    (
        ["payer_name", "denial_category"],
        {"claim_status": ["Denied"], "denial_code": ["R1", "R2"]},
    ),
    (
        ["month_name", "specialty"],
        {"payer_type": ["Private"], "denial_category": ["Billing Error", "Not Denied"]},
    ),
    (["is_weekend", "quarter"], {"category": ["Scan"], "year": [2021]}),
    (["date_key"], {"weekday_name": ["Monday", "Wednesday"]}),
    (
        ["payer_id"],
        {
            "date_key": [date(2021, 4, day) for day in range(1, 31)]
            + [date(2021, 3, 30), date(2021, 3, 31)]
        },
    ),
]


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    return Star.from_folder(spark, write_tables(tmp_path_factory.mktemp("odd"), TABLES))


def get_members_by_key(dimension):
    rows = (
        [*TABLES[dimension], schema.NO_DENIAL_REASON]
        if dimension is schema.DIM_DENIAL_REASON
        else TABLES[dimension]
    )
    members = [dict(zip(dimension.columns, row)) for row in rows]
    if dimension is schema.DIM_DATE:
        members = [
            member | {"is_weekend": int(member["is_weekend"] == "True")}
            for member in members
        ]
    return {member[dimension.key]: member for member in members}


def denormalize_claims(attributes):
    claims = [
        dict(zip(schema.FACT_CLAIMS.columns, row)) for row in TABLES[schema.FACT_CLAIMS]
    ]
    for dimension in schema.DIMENSIONS:
        if attributes & (dimension.columns.keys() - schema.FACT_CLAIMS.columns.keys()):
            members, join_key = get_members_by_key(dimension), dimension.fact_column
            claims = [
                claim | members[claim[join_key]]
                for claim in claims
                if claim[join_key] in members
            ]
    return claims


def apply_filters(rows, filters, ignored=()):
    return [
        row
        for row in rows
        if all(
            row[name] in values
            for name, values in filters.items()
            if name not in ignored
        )
    ]


def shift_to_previous_month(days):
    shifted_days = set()
    for day in days:
        prior_month_end = day.replace(day=1) - timedelta(1)
        is_full_month = all(
            day.replace(day=offset + 1) in days
            for offset in range(monthrange(day.year, day.month)[1])
        )
        day_numbers = (
            range(1, prior_month_end.day + 1)
            if is_full_month
            else [min(day.day, prior_month_end.day)]
        )
        shifted_days.update(
            prior_month_end.replace(day=day_number) for day_number in day_numbers
        )
    return shifted_days


def compute_expected_measures(claims, filters, calendar):
    def filter_denied(rows):
        return [row for row in rows if row["is_denied"] == 1]

    def sum_amount(rows, column="billed_amount"):
        return sum(row[column] for row in rows)

    filtered_claims = apply_filters(claims, filters)
    any_status_claims = apply_filters(claims, filters, {"claim_status"})
    prior_dates = shift_to_previous_month(
        {
            day["date_key"]
            for day in apply_filters(
                calendar, filters, filters.keys() - DATE_ATTRIBUTES
            )
        }
    )
    prior_claims = [
        claim
        for claim in apply_filters(claims, filters, DATE_ATTRIBUTES)
        if claim["service_date"] in prior_dates
    ]
    paid_claims = apply_filters(filtered_claims, {"claim_status": ["Paid"]})
    payment_lags = [
        (row["paid_date"] - row["submitted_date"]).days
        for row in paid_claims
        if row["paid_date"]
    ]
    rate = (
        len(filter_denied(filtered_claims)) / len(filtered_claims)
        if filtered_claims
        else 0.0
    )
    prior_rate = (
        len(filter_denied(prior_claims)) / len(prior_claims) if prior_claims else None
    )
    all_reasons_total = sum_amount(
        filter_denied(apply_filters(claims, filters, REASON_ATTRIBUTES))
    )
    return {
        "total_claims": len(filtered_claims),
        "denied_claims": len(filter_denied(filtered_claims)),
        "denial_rate": rate,
        "paid_claims": sum(row["claim_status"] == "Paid" for row in any_status_claims),
        "pending_claims": sum(
            row["claim_status"] == "Pending" for row in any_status_claims
        ),
        "total_billed": sum_amount(filtered_claims),
        "total_denied_billed": sum_amount(filter_denied(filtered_claims)),
        "total_paid": sum_amount(filtered_claims, "paid_amount"),
        "avg_days_to_payment": (
            sum(payment_lags) / len(payment_lags) if payment_lags else None
        ),
        "prior_rate": prior_rate,
        "mom_change": rate - (prior_rate or 0),
        "share_of_denied_dollars": (
            float(sum_amount(filter_denied(filtered_claims)) / all_reasons_total)
            if all_reasons_total
            else 0.0
        ),
        "rate_min_volume": rate if len(filtered_claims) >= 50 else None,
    }


def expected_rows(measures, by, slicers):
    claims = denormalize_claims({*by, *slicers})
    calendar = get_members_by_key(schema.DIM_DATE).values()
    groups = (
        {tuple(claim[name] for name in by) for claim in apply_filters(claims, slicers)}
        if by
        else {()}
    )
    for group in groups:
        values = compute_expected_measures(
            claims,
            slicers | {name: [value] for name, value in zip(by, group)},
            calendar,
        )
        yield (*group, *(values[name] for name in measures))


@pytest.mark.parametrize(
    ("by", "slicers"), FILTER_CONTEXTS, ids=lambda names: "+".join(names) or "none"
)
def test_measures_match_reference_in_each_filter_context(star, by, slicers):
    current_period_measures = [
        name for name in MEASURES if name not in ("prior_rate", "mom_change")
    ]
    for measures in (list(MEASURES), current_period_measures):
        assert_same_rows(
            collect_sorted_rows(evaluate(star, measures, by, slicers)),
            expected_rows(measures, by, slicers),
        )


def test_prior_rate_uses_previous_calendar_month_not_previous_row(spark):
    service_dates = ["2020-12-31", "2021-01-15", "2021-03-31", "2021-04-01"]
    star = make_star(
        spark,
        [{"service_date": day, "claim_status": "Denied"} for day in service_dates],
    )
    assert collect_sorted_rows(
        evaluate(star, ["prior_rate", "mom_change"], ["month"], {"year": [2021]})
    ) == [
        (1, 1.0, 0.0),
        (3, None, 1.0),
        (4, 1.0, 0.0),
    ]


def test_measures_cannot_override_filters_of_sliced_star(spark):
    star = make_star(spark, [{"claim_status": "Denied"}, {"claim_status": "Paid"}])
    denied_filter = {"claim_status": ["Denied"]}
    assert collect_sorted_rows(
        evaluate(star, ["paid_claims"], slicers=denied_filter)
    ) == [(1,)]
    assert collect_sorted_rows(
        evaluate(star.sliced(denied_filter), ["paid_claims"])
    ) == [(0,)]


def test_evaluate_supports_custom_measures(spark):
    star = make_star(
        spark,
        [
            {"claim_status": "Denied"},
            {"claim_status": "Paid", "paid_amount": 50},
            {"payer_id": 2},
        ],
    )
    custom_measures = {
        "collection_rate": Measure(fraction, ("payments", "billed")),
        "rate_from_two": Measure(
            partial(rate_with_min_volume, min_claims=2), ("denials", "claims")
        ),
    }
    assert collect_sorted_rows(evaluate(star, custom_measures, ["payer_name"])) == [
        ("Alder", 0.25, 0.5),
        ("Birch", 0.0, None),
    ]


def test_invalid_requests_raise_descriptive_errors(star):
    with pytest.raises(ValueError, match="unknown measures.*profit"):
        evaluate(star, ["profit"])
    with pytest.raises(ValueError, match="unknown attributes.*colour"):
        evaluate(star, ["total_claims"], ["colour"])
    with pytest.raises(ValueError, match="only once"):
        evaluate_levels(star, ["total_claims"], [["year", "month"], ["month", "year"]])
    with pytest.raises(ValueError, match="date_key"):
        evaluate(star, ["prior_rate"], ["service_date"])
    with pytest.raises(TypeError, match="list of values"):
        evaluate(star, ["paid_claims"], slicers={"claim_status": "Paid"})

"""Tests for the foreign key audit of a claims export. All claims and data errors are synthetic."""

import pytest

from claimstar.plans import audits, cleaning
from claimstar.schema import RAW_CLAIMS
from claimstar.sources.tables import read_table
from tests.builders import make_raw_claims_df, make_raw_claim, make_star
from tests.support import (
    NO_BROADCAST_SETTINGS,
    sort_rows,
    collect_sorted_rows,
    settings,
    write_table,
)

EDGE_CASE_CLAIMS = [
    make_raw_claim("twice", cpt_code="100", denial_code="r1"),
    make_raw_claim("twice", cpt_code="100", denial_code="r1"),
    make_raw_claim(" sound copy first"),
    make_raw_claim("sound copy first", payer_id="9"),
    make_raw_claim(" faulty copy first", provider_id="+09"),
    make_raw_claim("faulty copy first "),
    make_raw_claim("rejected copy first", billed_amount="0"),
    make_raw_claim("rejected copy first", payer_id="9"),
    make_raw_claim(
        "null keys", provider_id=None, payer_id="x", cpt_code=None, denial_code=" "
    ),
    make_raw_claim(None, service_date="2019-01-01"),
    make_raw_claim(None, payer_id="9"),
    make_raw_claim("", cpt_code=" "),
    make_raw_claim("  "),
]
EXPECTED_VIOLATIONS = [
    ("twice", "cpt_code", "100"),
    ("twice", "denial_code", "r1"),
    ("faulty copy first", "provider_id", "9"),
    (None, "service_date", "2019-01-01"),
    ("", "cpt_code", ""),
]


@pytest.mark.parametrize("limits", [{}, NO_BROADCAST_SETTINGS])
def test_deduplicates_only_claims_with_unknown_key_in_any_row(
    spark, tmp_path, monkeypatch, limits
):
    row_counts, deduplicate = [], cleaning.deduplicate

    def deduplicate_spy(raw):
        row_counts.append(raw.count())
        return deduplicate(raw)

    monkeypatch.setattr(cleaning, "deduplicate", deduplicate_spy)
    valid_claims = [make_raw_claim(f"C{number // 2}") for number in range(40_000)]
    write_table(
        tmp_path / "raw_claims.parquet", RAW_CLAIMS, valid_claims + EDGE_CASE_CLAIMS
    )
    with settings(spark, limits):
        violations_df = audits.unknown_dimension_keys(
            read_table(spark, str(tmp_path), RAW_CLAIMS), make_star(spark)
        )
        assert collect_sorted_rows(violations_df) == sort_rows(EXPECTED_VIOLATIONS)
    assert 0 < sum(row_counts) < len(EDGE_CASE_CLAIMS)


@pytest.mark.parametrize(
    "claims, findings",
    [(EDGE_CASE_CLAIMS, EXPECTED_VIOLATIONS), ([make_raw_claim("C1")], []), ([], [])],
)
def test_audit_handles_mostly_invalid_fully_valid_and_empty_exports(
    spark, claims, findings
):
    assert collect_sorted_rows(
        audits.unknown_dimension_keys(
            make_raw_claims_df(spark, *claims), make_star(spark)
        )
    ) == sort_rows(findings)

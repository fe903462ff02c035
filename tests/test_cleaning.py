"""Tests for cleaning an export without shuffling rows with unique IDs. All claims and data errors are synthetic."""

import pytest

from claimstar.jobs.cleaning import clean_claims
from claimstar.jobs.cleaning_sql import CLEAN_CLAIMS
from claimstar.operators import joins
from claimstar.plans import cleaning
from claimstar.schema import RAW_CLAIMS
from tests.builders import make_raw_claim
from tests.support import assert_matches_sql, get_physical_plan, write_table

UNIQUE_CLAIMS = [make_raw_claim(f" C{number} ") for number in range(20_000)] + [
    make_raw_claim("twice\t"),
    make_raw_claim("TWICE"),
]
DUPLICATE_CLAIMS = [
    make_raw_claim("twice"),
    make_raw_claim("twice"),
    make_raw_claim(" padded", claim_status="denied"),
    make_raw_claim("padded "),
    make_raw_claim("rejected copy first", billed_amount="0"),
    make_raw_claim("rejected copy first"),
    make_raw_claim(None, patient_id=None),
    make_raw_claim(None),
    make_raw_claim(""),
    make_raw_claim("  ", patient_id="P0"),
]


@pytest.fixture
def deduplicated_rows(monkeypatch):
    """Record the input row count of each call to `cleaning.deduplicate`."""
    row_counts, deduplicate = [], cleaning.deduplicate

    def deduplicate_spy(raw):
        row_counts.append(raw.count())
        return deduplicate(raw)

    monkeypatch.setattr(cleaning, "deduplicate", deduplicate_spy)
    return row_counts


def clean_and_compare(spark, folder, claims):
    write_table(folder / "raw_claims.parquet", RAW_CLAIMS, claims)
    cleaned_df = clean_claims(spark, str(folder))
    assert_matches_sql(cleaned_df, folder, CLEAN_CLAIMS)
    return cleaned_df


def test_deduplicates_only_rows_with_duplicate_ids(spark, tmp_path, deduplicated_rows):
    clean_and_compare(spark, tmp_path, UNIQUE_CLAIMS + DUPLICATE_CLAIMS)
    assert deduplicated_rows == [len(DUPLICATE_CLAIMS)]


def test_bloom_filter_false_positives_do_not_drop_or_duplicate_claims(
    spark, tmp_path, monkeypatch, deduplicated_rows
):
    monkeypatch.setattr(joins, "BLOOM_WORDS", 1)
    clean_and_compare(spark, tmp_path, UNIQUE_CLAIMS + DUPLICATE_CLAIMS)
    assert len(DUPLICATE_CLAIMS) < sum(deduplicated_rows) < len(UNIQUE_CLAIMS)


def test_skips_broadcast_when_all_ids_are_duplicated(spark, tmp_path):
    assert "Broadcast" not in get_physical_plan(
        clean_and_compare(spark, tmp_path, UNIQUE_CLAIMS * 2)
    )


@pytest.mark.parametrize(
    "claims",
    [[*UNIQUE_CLAIMS, make_raw_claim(None), make_raw_claim(" ")], []],
    ids=["lone odd ids", "no rows"],
)
def test_cleans_exports_without_duplicates(spark, tmp_path, claims):
    clean_and_compare(spark, tmp_path, claims)

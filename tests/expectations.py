"""Check each job's result against its reference SQL."""

import importlib
import math
from fractions import Fraction

from claimstar.catalog import JOBS
from claimstar.jobs import analysis_sql, cleaning_sql, loading_sql, models, streams_sql
from tests.support import (
    assert_keys_are_consecutive,
    assert_matches_sql,
    query,
    collect_sorted_rows,
)


def _get_max_claim_key(folder):
    return collect_sorted_rows(
        query(folder, "SELECT coalesce(max(claim_key), 0) FROM fact_claims")
    )[0][0]


def quarantine_log(result, folder):
    assert_matches_sql(
        result.drop("logged_at"), folder, cleaning_sql.QUARANTINED_CLAIMS
    )
    assert dict(result.dtypes)["logged_at"] == "timestamp_ntz"
    assert result.where("logged_at IS NULL").isEmpty()


def clean_and_load(result, folder):
    assert_matches_sql(result.drop("claim_key"), folder, loading_sql.LOADED_CLAIMS)
    assert_keys_are_consecutive(result, after=0)


def fact_insert_missing(result, folder):
    assert_matches_sql(result.drop("claim_key"), folder, loading_sql.APPENDED_CLAIMS)
    assert_keys_are_consecutive(result, after=_get_max_claim_key(folder))


def stream_fact_load(result, folder):
    assert_matches_sql(result.drop("claim_key"), folder, streams_sql.STREAMED_CLAIMS)
    assert_keys_are_consecutive(result, after=_get_max_claim_key(folder))


def surrogate_key(result, folder):
    assert_matches_sql(
        result.drop("claim_key"),
        folder,
        f"SELECT claim_id FROM ({cleaning_sql.CLEAN_CLAIMS})",
    )
    assert_keys_are_consecutive(result, after=_get_max_claim_key(folder))


def upsert_resent_claims(result, folder):
    assert_matches_sql(result.drop("claim_key"), folder, loading_sql.MERGED_CLAIMS)
    existing_df = result.where("action != 'inserted'").select("claim_key", "claim_id")
    assert_matches_sql(
        existing_df, folder, "SELECT claim_key, claim_id FROM fact_claims"
    )
    assert_keys_are_consecutive(
        result.where("action = 'inserted'"), after=_get_max_claim_key(folder)
    )


def approx_denial_hotspots(result, folder):
    assert_matches_sql(result, folder, analysis_sql.DENIAL_HOTSPOTS)


def approx_denied_patients(result, folder):
    estimated = collect_sorted_rows(result)
    exact = collect_sorted_rows(query(folder, analysis_sql.EXACT_PATIENT_COUNTS))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        for estimate, count in zip(estimated_row[3:], exact_row[3:]):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def approx_payment_percentiles(result, folder):
    estimated = collect_sorted_rows(result)
    exact = collect_sorted_rows(query(folder, analysis_sql.SORTED_PAYMENT_METRICS))
    assert [row[:3] for row in estimated] == [
        (metric, payer, len(values)) for metric, payer, values in exact
    ]
    tolerance = Fraction(5, 1000)
    for row, (_, _, values) in zip(estimated, exact):
        for estimate, quantile in zip(
            row[3:], (Fraction(50, 100), Fraction(90, 100), Fraction(99, 100))
        ):
            min_rank = math.floor((quantile - tolerance) * len(values))
            max_rank = math.ceil((quantile + tolerance) * len(values))
            assert estimate in values[max(min_rank, 1) - 1 : max_rank]


PARTIALLY_SPECIFIED_JOBS = (
    quarantine_log,
    clean_and_load,
    fact_insert_missing,
    stream_fact_load,
    surrogate_key,
    upsert_resent_claims,
    approx_denial_hotspots,
    approx_denied_patients,
    approx_payment_percentiles,
)

# Models have no fixed result; they are evaluated on held-out data instead.
NON_MODEL_JOBS = [
    name for name, job in JOBS.items() if job.__module__ != models.__name__
]


def check_result(job_name, result, folder):
    """Validate a job's result for the input tables in `folder`."""
    for check in PARTIALLY_SPECIFIED_JOBS:
        if check.__name__ == job_name:
            return check(result, folder)
    sql_module = importlib.import_module(f"{JOBS[job_name].__module__}_sql")
    return assert_matches_sql(result, folder, getattr(sql_module, job_name.upper()))

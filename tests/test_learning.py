"""Tests for the models: holdout accuracy, target leakage, and handling of edge-case or empty data."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count, expr

from claimstar.jobs import models
from claimstar.jobs.models import CUTOFF
from claimstar.learning import denials, forecast, payment_delay, segments
from claimstar.learning.classifier import ClaimClassifier
from claimstar.learning.features import build_claim_features
from claimstar.model.star import Star
from claimstar.sources.warehouse import Warehouse
from tests.builders import notices, make_star
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import assert_matches_sql, query, collect_sorted_rows

HOLDOUT_CONDITION = f"submitted_date >= DATE '{CUTOFF}'"
CODED_DENIALS_SQL = """
    SELECT * FROM fact_claims JOIN dim_denial_reason USING (denial_code) WHERE is_denied = 1 AND denial_code <> 'NONE'
"""

# The rows each model must score, with the columns that hold observed values rather than predictions.
POPULATION_QUERIES = {
    models.denial_risk_model: f"SELECT claim_id FROM fact_claims WHERE {HOLDOUT_CONDITION}",
    models.denial_category_model: f"""
        SELECT claim_id, denial_category AS actual_category
        FROM fact_claims LEFT JOIN (FROM dim_denial_reason WHERE denial_code <> 'NONE') USING (denial_code)
        WHERE is_denied = 1 AND ({HOLDOUT_CONDITION} OR denial_category ISNULL)""",
    models.payment_delay_model: f"""
        SELECT claim_id,
            if(claim_status = 'Paid' AND paid_date >= submitted_date, paid_date - submitted_date, NULL)::INT
                AS actual_days
        FROM fact_claims WHERE claim_status = 'Pending' OR claim_status = 'Paid' AND {HOLDOUT_CONDITION}""",
    models.provider_denial_segments: f"""
        SELECT provider_id, count(*) AS coded_denials FROM ({CODED_DENIALS_SQL})
        WHERE provider_id IN (SELECT provider_id FROM fact_claims GROUP BY ALL HAVING count(*) >= 50) GROUP BY ALL""",
}


@pytest.fixture(scope="module", autouse=True)
def session_that_has_observed_a_metric(spark):
    """Register an Observation, as loads do, because models must work in the same session afterwards."""
    spark.range(1).observe(Observation(), count("*")).collect()


def run(job, spark, folder, warehouse_path):
    """Run a model job, check that it scores the expected rows, and return its result (as pandas) and warehouse."""
    result_df = job(spark, folder, str(warehouse_path))
    assert_matches_sql(
        result_df.select(*query(folder, POPULATION_QUERIES[job]).column_names),
        folder,
        POPULATION_QUERIES[job],
    )
    return result_df.toArrow().to_pandas(), Warehouse(spark, str(warehouse_path))


def load_star_with_replaced_outcomes(spark, folder, **outcomes):
    """Load the star schema from `folder`, overriding the given columns for claims submitted on or after the cutoff."""
    star = Star.from_folder(spark, folder)
    overrides = {
        name: expr(f"if({HOLDOUT_CONDITION}, {value}, {name})")
        for name, value in outcomes.items()
    }
    return Star(
        lambda name: (
            star.read(name).withColumns(overrides)
            if name == "fact_claims"
            else star.read(name)
        )
    )


def test_denial_risk_beats_base_rate_without_target_leakage(spark, tables, tmp_path):
    scores, warehouse = run(models.denial_risk_model, spark, tables, tmp_path)
    adjudicated = query(
        tables,
        f"SELECT *, {HOLDOUT_CONDITION} AS later FROM fact_claims WHERE claim_status IN ('Paid', 'Denied')",
    )
    adjudicated = adjudicated.to_pandas()
    holdout = adjudicated.merge(scores, on="claim_id")
    num_denied = holdout.is_denied.sum()
    num_paid = (1 - holdout.is_denied).sum()
    auc = (
        holdout.denial_risk.rank()[holdout.is_denied == 1].sum()
        - num_denied * (num_denied + 1) / 2
    ) / (num_denied * num_paid)
    brier_score = ((holdout.is_denied - holdout.denial_risk) ** 2).mean()
    baseline_brier_score = (
        (holdout.is_denied - adjudicated.is_denied[~adjudicated.later].mean()) ** 2
    ).mean()
    assert auc >= 0.66 and brier_score < baseline_brier_score
    assert np.allclose(
        holdout.dollars_at_risk,
        holdout.denial_risk * holdout.billed_amount.astype(float),
    )
    [reported_metrics] = collect_sorted_rows(warehouse.read(denials.RISK_QUALITY))
    assert reported_metrics == pytest.approx(
        (len(holdout), auc, brier_score, baseline_brier_score), abs=1e-3
    )

    saved_model = ClaimClassifier.load(warehouse, denials.RISK_MODEL)
    outcomes = {
        "claim_status": "'Denied'",
        "is_denied": "1",
        "denial_code": "'X'",
        "paid_date": "NULL",
    }
    modified_star = load_star_with_replaced_outcomes(spark, tables, **outcomes)
    rescored_df = denials.score_risk(
        saved_model, modified_star.where(HOLDOUT_CONDITION)
    ).select("claim_id", "denial_risk")
    assert dict(collect_sorted_rows(rescored_df)) == dict(
        zip(scores.claim_id, scores.denial_risk)
    )
    denials.model_denial_risk(modified_star, warehouse, CUTOFF)
    assert collect_sorted_rows(
        warehouse.read(denials.RISK_SCORES).select("claim_id", "denial_risk")
    ) == collect_sorted_rows(rescored_df)


def test_denial_category_beats_majority_class_without_target_leakage(
    spark, tables, tmp_path
):
    predictions, warehouse = run(models.denial_category_model, spark, tables, tmp_path)
    training_sql = f"FROM ({CODED_DENIALS_SQL}) WHERE NOT {HOLDOUT_CONDITION}"
    majority_class = collect_sorted_rows(
        query(tables, f"SELECT mode(denial_category) {training_sql}")
    )[0][0]
    labeled = predictions.dropna()
    accuracy = (labeled.predicted_category == labeled.actual_category).mean()
    baseline_accuracy = (labeled.actual_category == majority_class).mean()
    assert accuracy >= baseline_accuracy + 0.05
    assert collect_sorted_rows(warehouse.read(denials.CATEGORY_QUALITY)) == [
        pytest.approx((len(labeled), accuracy, baseline_accuracy))
    ]

    denials.model_denial_category(
        load_star_with_replaced_outcomes(spark, tables, denial_code="'NONE'"),
        warehouse,
        CUTOFF,
    )
    retrained_df = warehouse.read(denials.CATEGORY_PREDICTIONS).select(
        "claim_id", "predicted_category"
    )
    assert dict(collect_sorted_rows(retrained_df)) == dict(
        zip(predictions.claim_id, predictions.predicted_category)
    )


def test_payment_delay_beats_median_baseline_without_target_leakage(
    spark, tables, tmp_path
):
    predictions, warehouse = run(models.payment_delay_model, spark, tables, tmp_path)
    training_sql = f"FROM fact_claims WHERE claim_status = 'Paid' AND paid_date >= submitted_date AND NOT {HOLDOUT_CONDITION}"
    median = collect_sorted_rows(
        query(tables, f"SELECT median(paid_date - submitted_date) {training_sql}")
    )[0][0]
    paid = predictions.dropna()
    mae = (paid.actual_days - paid.predicted_days).abs().mean()
    baseline_mae = (paid.actual_days - median).abs().mean()
    assert mae <= 0.8 * baseline_mae
    assert collect_sorted_rows(warehouse.read(payment_delay.DELAY_QUALITY)) == [
        pytest.approx((len(paid), mae, baseline_mae))
    ]

    payment_delay.model_payment_delay(
        load_star_with_replaced_outcomes(spark, tables, paid_date="submitted_date"),
        warehouse,
        CUTOFF,
    )
    retrained_df = warehouse.read(payment_delay.DELAY_PREDICTIONS).select(
        "claim_id", "predicted_days"
    )
    assert dict(collect_sorted_rows(retrained_df)) == dict(
        zip(predictions.claim_id, predictions.predicted_days)
    )
    rescored_df = payment_delay.DelayModel.load(warehouse).predict(
        Star.from_folder(spark, tables)
    )
    assert set(collect_sorted_rows(retrained_df)) < set(
        collect_sorted_rows(rescored_df.drop("actual_days"))
    )


def test_segments_are_compact_and_assign_providers_to_nearest_centroid(
    spark, tables, tmp_path
):
    assignments, warehouse = run(
        models.provider_denial_segments, spark, tables, tmp_path
    )
    coded_denials = query(tables, CODED_DENIALS_SQL).to_pandas()
    counts = (
        coded_denials.groupby(["provider_id", "denial_category"])
        .size()
        .unstack(fill_value=0)
    )
    profiles = (
        counts.loc[assignments.provider_id].to_numpy()
        / assignments.coded_denials.to_numpy()[:, None]
    )
    centroids = np.array(
        [
            profiles[assignments.segment == segment].mean(axis=0)
            for segment in (1, 2, 3, 4)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(
        assignments.distance,
        distances[range(len(assignments)), assignments.segment - 1],
    )
    assert (distances.argmin(axis=1) + 1 == assignments.segment).mean() >= 0.95
    assert (assignments.distance**2).sum() <= 0.7 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    for segment, size, mean_profile in warehouse.read(
        segments.SEGMENT_PROFILES
    ).collect():
        assert size == (assignments.segment == segment).sum()
        assert mean_profile == pytest.approx(
            dict(zip(counts.columns, centroids[segment - 1]))
        )


@pytest.mark.parametrize("job", POPULATION_QUERIES, ids=lambda job: job.__name__)
@pytest.mark.parametrize("is_empty", [False, True], ids=["odd", "empty"])
def test_models_score_all_eligible_rows_of_edge_case_tables(
    spark, tmp_path, job, is_empty
):
    folder = write_tables(
        tmp_path,
        {
            table: [] if is_empty else rows
            for table, rows in make_edge_case_tables().items()
        },
    )
    result, _ = run(job, spark, folder, tmp_path / "warehouse")
    valid_ranges = {
        "denial_risk": (0, 1),
        "predicted_days": (0, 10_000),
        "segment": (1, 4),
        "distance": (0, math.sqrt(2)),
    }
    assert result.iloc[:, -1].notna().all()
    assert all(
        result[name].between(*valid_ranges[name]).all()
        for name in valid_ranges.keys() & set(result.columns)
    )


def test_models_handle_empty_or_single_class_training_data(spark, warehouse):
    training_claim = {"claim_status": "Denied", "submitted_date": "2021-04-01"}
    star = make_star(spark, [training_claim, {"payer_id": 99}])
    denials.model_denial_risk(star, warehouse, CUTOFF)
    denials.model_denial_category(star, warehouse, CUTOFF)
    payment_delay.model_payment_delay(star, warehouse, CUTOFF)
    assert collect_sorted_rows(
        warehouse.read(denials.RISK_SCORES).select("claim_id", "denial_risk")
    ) == [("C2", 1.0)]
    assert collect_sorted_rows(warehouse.read(denials.CATEGORY_PREDICTIONS)) == [
        ("C1", None, None)
    ]
    assert collect_sorted_rows(warehouse.read(payment_delay.DELAY_PREDICTIONS)) == [
        ("C2", None, 0.0)
    ]


def test_forecast_is_not_biased_by_pending_claims_in_last_month(spark):
    service_dates = [date(2021, 1, 1) + timedelta(offset) for offset in range(348)]
    statuses = ["Denied", "Paid", "Paid", "Paid"]
    claims = [
        {
            "service_date": day,
            "submitted_date": day,
            "claim_status": "Pending" if day.month == 12 else status,
        }
        for day in service_dates
        for status in statuses
    ]
    forecast_rows = forecast.forecast_denials(make_star(spark, claims)).collect()
    assert [row.forecast_month for row in forecast_rows] == [
        date(2022, month, 1) for month in (1, 2, 3)
    ]
    assert [row.denial_rate for row in forecast_rows] == pytest.approx([0.25] * 3)
    assert [row.denied_billed for row in forecast_rows] == [3100, 2800, 3100]
    assert all(
        row.denied_billed_low < row.denied_billed < row.denied_billed_high
        for row in forecast_rows
    )


def make_constant_rate_claims(days, lag):
    """Build eight claims per service date from 2021-01-01, two of them denied, all submitted `lag` days later."""
    service_dates = [date(2021, 1, 1) + timedelta(offset) for offset in range(days)]
    return [
        {
            "service_date": day,
            "submitted_date": day + timedelta(lag),
            "claim_status": status,
        }
        for day in service_dates
        for status in ["Denied", "Paid", "Paid", "Paid"] * 2
    ]


def test_forecast_adjusts_for_submission_lag_and_ignores_outlier_dates(spark):
    outlier_claims = [
        {"service_date": "2021-07-01", "submitted_date": "2021-07-01"},
        {"service_date": "2021-11-15"},
    ]
    forecast_rows = forecast.forecast_denials(
        make_star(
            spark, [*make_constant_rate_claims(days=161, lag=20), *outlier_claims]
        )
    ).collect()
    assert [row.forecast_month for row in forecast_rows] == [
        date(2021, month, 1) for month in (7, 8, 9)
    ]
    assert [row.denied_billed for row in forecast_rows] == [6200, 6200, 6000]


def test_backtest_has_no_lookahead_bias(spark):
    def run_backtest(*extra_claims):
        star = make_star(
            spark, [*extra_claims, *make_constant_rate_claims(days=181, lag=0)]
        )
        backtest_df = forecast.backtest(
            star, notices(spark, (1, "2021-07-05")), date(2021, 6, 30)
        )
        return collect_sorted_rows(
            backtest_df.select("forecast_month", "expected_claims", "denied_billed")
        )

    pending_claim = {
        "service_date": "2021-06-20",
        "submitted_date": "2021-06-21",
        "billed_amount": 9000,
    }
    unsubmitted_claim = {
        **pending_claim,
        "submitted_date": "2021-07-01",
        "claim_status": "Denied",
    }
    assert run_backtest(pending_claim) == run_backtest(
        {**pending_claim, "claim_status": "Denied"}, unsubmitted_claim
    )


def test_classifier_fits_coefficient_for_every_feature_value(spark):
    claims = [
        {"cpt_code": code, "claim_status": ["Paid", "Denied"][code % 2]}
        for code in range(4500)
    ]
    features_df = build_claim_features(make_star(spark, claims))
    scored_df = ClaimClassifier.fit(features_df, "claim_status").probabilities(
        features_df
    )
    assert scored_df.where("probabilities[claim_status] <= 0.505").isEmpty()


def test_forecast_beats_last_month_baseline_and_intervals_cover_actuals(
    spark, data_root
):
    backtest = (
        models.forecast_backtest(spark, f"{data_root}/sf0.1").toArrow().to_pandas()
    )
    actual = backtest.actual_denied_billed
    assert (backtest.denied_billed - actual).abs().sum() < (
        backtest.last_month_denied_billed - actual
    ).abs().sum()
    assert (
        actual.between(backtest.denied_billed_low, backtest.denied_billed_high).mean()
        >= 0.8
    )


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd", "empty"])
def test_forecast_returns_three_non_null_rows_per_payer(spark, tmp_path, is_empty):
    folder = write_tables(
        tmp_path,
        {
            table: [] if is_empty else rows
            for table, rows in make_edge_case_tables().items()
        },
    )
    forecast_df = models.denied_dollars_forecast(spark, folder)
    join_sql = "fact_claims JOIN dim_payer USING (payer_id) JOIN dim_date ON date_key = service_date"
    expected_sql = (
        f"SELECT DISTINCT payer_name, unnest([1, 2, 3]) AS months_ahead FROM {join_sql}"
    )
    assert_matches_sql(
        forecast_df.dropna().select("payer_name", "months_ahead"), folder, expected_sql
    )

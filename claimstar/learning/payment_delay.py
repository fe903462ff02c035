"""Predict the number of days from claim submission to payment."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, log1p

from claimstar.learning.features import (
    FEATURES,
    PRIOR_STRENGTH,
    SOLVER_SETTINGS,
    apply_model,
    build_claim_features,
    fit_linear_pipeline,
)
from claimstar.learning.store import load_model, save_model
from claimstar.model.star import Star
from claimstar.session import run_concurrently
from claimstar.sources.scratch import materialize, scratch_scope
from claimstar.sources.warehouse import Warehouse

DELAY_MODEL = "payment_delay_model"
DELAY_PREDICTIONS = "payment_delay_predictions"
DELAY_QUALITY = "payment_delay_quality"

HAS_DELAY = "claim_status = 'Paid' AND paid_date >= submitted_date"
ACTUAL_DAYS = (
    f"if({HAS_DELAY}, datediff(paid_date, submitted_date), NULL) AS actual_days"
)


@dataclass(frozen=True)
class DelayModel:
    """A regression on log-transformed payment delay, with the minimum, median and maximum training delays.

    Delays are skewed and feature effects are multiplicative. Predicting in log space approximates the median delay,
    which minimizes absolute error. `regression` is None if the training data has fewer than two distinct delays.
    """

    regression: PipelineModel | None
    shortest: float
    median: float
    longest: float

    @classmethod
    @scratch_scope()
    def fit(cls, star: Star) -> DelayModel:
        """Train the model on the paid claims in `star`."""
        grouped_claims = build_claim_features(star.where(HAS_DELAY)).groupBy(
            *FEATURES, expr(ACTUAL_DAYS)
        )
        training_data = materialize(
            grouped_claims.agg(expr("count(*) AS weight")), "cells"
        )
        quantiles = training_data.selectExpr(
            "percentile(actual_days, array(0, 0.5, 1), weight)"
        ).first()[0]
        min_days, median_days, max_days = quantiles or (0.0, 0.0, 0.0)
        if min_days == max_days:
            return cls(None, min_days, median_days, max_days)
        reg_param = PRIOR_STRENGTH / training_data.selectExpr("sum(weight)").first()[0]
        regression = LinearRegression(regParam=reg_param, **SOLVER_SETTINGS)
        model = fit_linear_pipeline(
            regression, training_data.withColumn("label", log1p("actual_days"))
        )
        return cls(model, min_days, median_days, max_days)

    def predict(self, star: Star) -> DataFrame:
        """Return each claim's `predicted_days`, clipped to the training range, and its `actual_days` if known."""
        claims = build_claim_features(star)
        prediction_expr = f"{self.median}d"
        if self.regression is not None:
            claims = apply_model(self.regression, claims)
            prediction_expr = f"round(least(greatest(expm1(prediction), {self.shortest}d), {self.longest}d), 2)"
        return claims.selectExpr(
            "claim_id", ACTUAL_DAYS, f"{prediction_expr} AS predicted_days"
        )

    def save(self, warehouse: Warehouse, name: str = DELAY_MODEL) -> None:
        save_model(
            warehouse, name, self.regression, [self.shortest, self.median, self.longest]
        )

    @classmethod
    def load(cls, warehouse: Warehouse, name: str = DELAY_MODEL) -> DelayModel:
        regression, quantiles = load_model(warehouse, name)
        return cls(regression, *quantiles)


def model_payment_delay(star: Star, warehouse: Warehouse, cutoff: date) -> None:
    """Train on claims submitted before `cutoff`, then score later paid claims and all pending claims.

    The model, predictions and holdout metrics are saved in a single commit.
    """
    is_before_cutoff = f"submitted_date < DATE '{cutoff}'"
    model = DelayModel.fit(star.where(is_before_cutoff))

    def score_and_evaluate() -> None:
        scoring_star = star.where(
            f"claim_status = 'Pending' OR (claim_status = 'Paid' AND NOT {is_before_cutoff})"
        )
        metrics = warehouse.replace(
            DELAY_PREDICTIONS, model.predict(scoring_star)
        ).selectExpr(
            "count(actual_days) AS held_out_claims",
            "avg(abs(actual_days - predicted_days)) AS mean_absolute_error",
            f"avg(abs(actual_days - {model.median}d)) AS baseline_mean_absolute_error",
        )
        warehouse.replace(DELAY_QUALITY, metrics)

    with warehouse.transaction():
        run_concurrently(
            warehouse.spark, [score_and_evaluate, partial(model.save, warehouse)]
        )

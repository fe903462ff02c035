"""Denial risk and denial category models.

Both use a time-based split to mirror production: they train on claims submitted before a cutoff date and are evaluated
on the rest. Each saves its model, predictions and evaluation metrics in one commit.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit

from claimstar.functions.numbers import fraction
from claimstar.learning.classifier import LIKELIEST_CLASS, ClaimClassifier
from claimstar.learning.features import build_claim_features
from claimstar.model.star import IS_DECIDED, Star
from claimstar.operators.joins import lookup_join
from claimstar.schema import DIM_DENIAL_REASON, NO_DENIAL_CODE
from claimstar.session import run_concurrently
from claimstar.sources.warehouse import Warehouse

RISK_MODEL = "denial_risk_model"
RISK_SCORES = "denial_risk_scores"
RISK_QUALITY = "denial_risk_quality"
CATEGORY_MODEL = "denial_category_model"
CATEGORY_PREDICTIONS = "denial_category_predictions"
CATEGORY_QUALITY = "denial_category_quality"

DENIED = "denied"


def score_risk(classifier: ClaimClassifier, star: Star) -> DataFrame:
    """Return each claim's `denial_risk`, `dollars_at_risk` (risk times billed amount) and actual outcome."""
    scored_df = classifier.probabilities(
        build_claim_features(star), key_source=star.claims()
    )
    return scored_df.selectExpr(
        "claim_id",
        f"round(coalesce(try_element_at(probabilities, '{DENIED}'), 0d), 6) AS denial_risk",
        "denial_risk * double(billed_amount) AS dollars_at_risk",
        "claim_status",
        "is_denied",
    )


def model_denial_risk(star: Star, warehouse: Warehouse, cutoff: date) -> None:
    """Train on adjudicated claims submitted before the cutoff, and score all claims submitted on or after it."""
    is_before_cutoff = f"submitted_date < DATE '{cutoff}'"
    train_df = build_claim_features(star.where(is_before_cutoff).where(IS_DECIDED))
    decision = expr(f"if(is_denied = 1, '{DENIED}', 'not denied')")
    classifier = ClaimClassifier.fit(
        train_df.withColumn("decision", decision), "decision"
    )
    train_denial_rate = classifier.counts.get(DENIED, 0) / max(
        1, sum(classifier.counts.values())
    )

    def score_and_evaluate() -> None:
        scores_df = warehouse.replace(
            RISK_SCORES, score_risk(classifier, star.where(f"NOT {is_before_cutoff}"))
        )
        warehouse.replace(
            RISK_QUALITY, evaluate_risk_scores(scores_df, train_denial_rate)
        )

    with warehouse.transaction():
        run_concurrently(
            warehouse.spark,
            [score_and_evaluate, partial(classifier.save, warehouse, RISK_MODEL)],
        )


def evaluate_risk_scores(scores_df: DataFrame, train_denial_rate: float) -> DataFrame:
    """Return one row of metrics for adjudicated claims: ROC AUC, MSE and the MSE of a constant baseline.

    Scores are binned to four decimal places, so claims are aggregated instead of globally sorted.
    """
    bins_df = (
        scores_df.where(IS_DECIDED)
        .groupBy(F.round("denial_risk", 4).alias("step"))
        .agg(
            expr("count_if(is_denied = 1) AS denied"),
            expr("count_if(is_denied != 1) AS others"),
            expr("sum(pow(is_denied - denial_risk, 2)) AS error"),
            expr(f"sum(pow(is_denied - {train_denial_rate}d, 2)) AS constant_error"),
        )
    )
    ranked_df = bins_df.withColumn(
        "others_below", expr("sum(others) OVER (ORDER BY step) - others / 2")
    )
    return ranked_df.select(
        expr("coalesce(sum(denied + others), 0) AS held_out_claims"),
        fraction(
            "sum(denied * others_below)", "double(sum(denied)) * sum(others)"
        ).alias("area_under_roc"),
        fraction("sum(error)", "sum(denied + others)").alias("mean_squared_error"),
        fraction("sum(constant_error)", "sum(denied + others)").alias(
            "baseline_mean_squared_error"
        ),
    )


def model_denial_category(star: Star, warehouse: Warehouse, cutoff: date) -> None:
    """Train on coded denials submitted before the cutoff, and predict a category for all remaining denials."""
    reasons_df = star.members(DIM_DENIAL_REASON).where(
        col("denial_code") != NO_DENIAL_CODE
    )
    labels_df = reasons_df.selectExpr(
        "denial_code", "denial_category AS actual_category"
    )
    denied = star.where("is_denied = 1")
    denials_df = lookup_join(
        build_claim_features(denied),
        labels_df,
        ["denial_code"],
        "left",
        key_source=denied.claims(),
    )
    is_training_row = expr(
        f"actual_category IS NOT NULL AND submitted_date < DATE '{cutoff}'"
    )
    classifier = ClaimClassifier.fit(
        denials_df.where(is_training_row), "actual_category"
    )

    def predict_and_evaluate() -> None:
        scored_df = classifier.probabilities(
            denials_df.where(~is_training_row), key_source=denied.claims()
        )
        predictions_df = scored_df.selectExpr(
            "claim_id", "actual_category", f"{LIKELIEST_CLASS} AS predicted_category"
        )
        holdout_df = warehouse.replace(CATEGORY_PREDICTIONS, predictions_df).where(
            "actual_category IS NOT NULL"
        )
        is_majority_class = col("actual_category") == lit(
            next(iter(classifier.counts), None)
        )
        metrics_df = holdout_df.select(
            expr("count(*) AS held_out_claims"),
            expr("avg(int(predicted_category = actual_category)) AS accuracy"),
            avg(is_majority_class.cast("int")).alias("baseline_accuracy"),
        )
        warehouse.replace(CATEGORY_QUALITY, metrics_df)

    with warehouse.transaction():
        run_concurrently(
            warehouse.spark,
            [predict_and_evaluate, partial(classifier.save, warehouse, CATEGORY_MODEL)],
        )

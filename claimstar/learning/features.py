"""Claim features available before adjudication, and helpers for fitting linear models on them.

Claims with identical features are aggregated into one weighted row, so the fact table is scanned once and the solver
iterates over a distributed table of feature combinations. On small datasets that table has nearly as many rows as the
fact table, but its size plateaus once most combinations have been seen.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, expr

from claimstar.functions.dates import FILING_BOUNDS, aging_bucket_index
from claimstar.model.star import Star

ATTRIBUTES = ("payer_type", "specialty", "department", "category")
CATEGORICAL = ("payer_id", "cpt_code", *ATTRIBUTES, "filing_band")
FEATURES = (*CATEGORICAL, "amount_doublings")

# Spark requires limits on vocabulary size and solver iterations. This value is effectively unlimited: every feature
# value gets a coefficient, and the solver stops when its objective improves by less than the tolerance.
MAX_ITERATIONS = 2**31 - 1
SOLVER_SETTINGS = {
    "weightCol": "weight",
    "standardization": False,
    "maxIter": MAX_ITERATIONS,
    "tol": 1e-4,
}

# L2 (ridge) regularization strength in units of claims. Shrinks the coefficients of rare feature values toward zero.
PRIOR_STRENGTH = 8.0


def build_claim_features(star: Star) -> DataFrame:
    """Return claims with the `FEATURES` columns. Claims with an unmatched key get null attributes for that dimension."""
    return star.claims(ATTRIBUTES, how="left").withColumns(
        {
            "filing_band": aging_bucket_index(
                datediff("submitted_date", "service_date"), FILING_BOUNDS
            ),
            "amount_doublings": expr(
                "round(4 * log2(greatest(double(billed_amount), 1d) / 200)) / 4"
            ),
        }
    )


def fit_linear_pipeline(estimator: Estimator, train_df: DataFrame) -> PipelineModel:
    """Fit a linear model on the `FEATURES` columns, one-hot encoding the categorical features."""
    vectorizer = CountVectorizer(
        inputCol="tokens", outputCol="indicators", vocabSize=MAX_ITERATIONS
    )
    assembler = VectorAssembler(
        inputCols=["indicators", "amount_doublings"], outputCol="features"
    )
    model = Pipeline(stages=[vectorizer, assembler, estimator]).fit(
        _add_feature_tokens(train_df)
    )
    drop_summary(model.stages[-1])
    return model


def drop_summary(model: Model) -> None:
    """Remove the training summary so the model can be serialized for tasks.

    The summary references the SparkSession, which is not serializable once any job has observed a metric in it.
    """
    model._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())


def apply_model(model: PipelineModel, claims_df: DataFrame) -> DataFrame:
    """Transform claims with a model from `fit_linear_pipeline`, adding its output columns."""
    return model.transform(_add_feature_tokens(claims_df))


def _add_feature_tokens(df: DataFrame) -> DataFrame:
    tokens = ", ".join(
        f"concat_ws('=', '{name}', string({name}))" for name in CATEGORICAL
    )
    return df.withColumn("tokens", expr(f"array({tokens})"))

"""Logistic regression classifier for claims, with per-provider adjustment factors.

Provider cardinality is too high for per-provider coefficients to fit on one machine. Provider effects are instead
aggregated after training, as each provider's observed-to-expected ratio per class, and joined in at scoring time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    col,
    count,
    expr,
    lit,
    map_from_arrays,
)

from claimstar.functions.numbers import fraction
from claimstar.learning.features import (
    FEATURES,
    PRIOR_STRENGTH,
    SOLVER_SETTINGS,
    apply_model,
    fit_linear_pipeline,
)
from claimstar.learning.store import load_model, save_model
from claimstar.operators.joins import lookup_join
from claimstar.sources.scratch import release_materialized, materialize
from claimstar.sources.warehouse import Warehouse

# Smoothing pseudocount added to observed and expected class counts, shrinking low-volume providers' factors toward 1.
PROVIDER_PRIOR = 3

LIKELIEST_CLASS = "array_max(transform(map_entries(probabilities), entry -> struct(entry.value, entry.key))).key"


@dataclass(frozen=True)
class ClaimClassifier:
    """Claim classifier with per-provider adjustments.

    `counts` holds the number of training claims per class, most frequent first. `model` is None if there are fewer
    than two classes.
    """

    counts: dict[str, int]
    model: PipelineModel | None = None
    provider_factors: DataFrame | None = None

    @classmethod
    def fit(cls, claims_df: DataFrame, label_column: str) -> ClaimClassifier:
        """Train a classifier on a string label column. `claims_df` must already contain the feature columns."""
        train_df = materialize(
            claims_df.selectExpr("provider_id", *FEATURES, label_column), "examples"
        )
        count_rows = train_df.groupBy(label_column).count().collect()
        counts = dict(sorted(count_rows, key=lambda row: (-row[1], row[0])))
        if len(counts) < 2:
            release_materialized(train_df)
            return cls(counts)

        indexed_df = train_df.withColumn(
            "label", array_position(lit(list(counts)), col(label_column)) - 1
        )
        weighted_df = materialize(
            indexed_df.groupBy(*FEATURES, "label").agg(count("*").alias("weight")),
            "cells",
        )
        reg_param = PRIOR_STRENGTH / sum(counts.values())
        model = fit_linear_pipeline(
            LogisticRegression(regParam=reg_param, **SOLVER_SETTINGS), weighted_df
        )
        provider_factors = materialize(
            _provider_factors(model, indexed_df, len(counts)), "provider-factors"
        )
        release_materialized(train_df, weighted_df)
        return cls(counts, model, provider_factors)

    def probabilities(
        self, claims_df: DataFrame, key_source: DataFrame | None = None
    ) -> DataFrame:
        """Add `probabilities`, a map from each class seen in training to its probability."""
        classes = lit(list(self.counts)).cast("array<string>")
        if self.model is None:
            constant_probs = array_repeat(lit(1.0), len(self.counts))
            return claims_df.withColumn(
                "probabilities", map_from_arrays(classes, constant_probs)
            )
        joined_df = lookup_join(
            claims_df, self.provider_factors, ["provider_id"], "left", key_source
        )
        scores = [
            f"base[{index}] * coalesce(factors[{index}], 1d)"
            for index in range(len(self.counts))
        ]
        scored_df = _add_base_probabilities(self.model, joined_df).withColumn(
            "total_odds", expr(" + ".join(scores))
        )
        normalized_probs = array(*(expr(f"{score} / total_odds") for score in scores))
        return scored_df.select(
            *claims_df.columns,
            map_from_arrays(classes, normalized_probs).alias("probabilities"),
        )

    def save(self, warehouse: Warehouse, name: str) -> None:
        with warehouse.transaction():
            save_model(warehouse, name, self.model, self.counts)
            if self.model is not None:
                warehouse.replace(f"{name}_provider_factors", self.provider_factors)

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> ClaimClassifier:
        model, counts = load_model(warehouse, name)
        return (
            cls(counts)
            if model is None
            else cls(counts, model, warehouse.read(f"{name}_provider_factors"))
        )


def _provider_factors(
    model: PipelineModel, train_df: DataFrame, num_classes: int
) -> DataFrame:
    def build_class_factor(index: int) -> Column:
        observed = f"count_if(label = {index})"
        expected = f"sum(base[{index}])"
        return fraction(
            f"{observed} + {PROVIDER_PRIOR}", f"{expected} + {PROVIDER_PRIOR}"
        )

    by_provider = _add_base_probabilities(model, train_df).groupBy("provider_id")
    return by_provider.agg(
        array(*map(build_class_factor, range(num_classes))).alias("factors")
    )


def _add_base_probabilities(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add `base`, the class probabilities before the provider adjustment."""
    return apply_model(model, df).select(
        *df.columns, vector_to_array(col("probability")).alias("base")
    )

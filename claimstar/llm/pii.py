"""Detect and redact PII using weak supervision, with no labelled examples.

Regex patterns extract candidate spans, and labelers vote on each. The label model estimates each labeler's accuracy
and converts the votes into soft labels. A logistic regression classifier is trained on those labels, using the votes
plus features that no labeler reads, so it can also classify spans on which every labeler abstains.

Training uses every candidate in the corpus, aggregated into counts per feature combination. Each feature has a small
fixed cardinality, so the number of combinations does not grow with the corpus. Inference requires no shuffle.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    from_json,
    inline,
    least,
    left,
    length,
    lit,
    ltrim,
    right,
    rtrim,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from claimstar.llm.corpus import text_or_empty
from claimstar.llm.expressions import let
from claimstar.llm.label_model import LabelModel, fit_label_model, logistic
from claimstar.llm.pii_candidates import CANDIDATE_PATTERNS, extract_candidates
from claimstar.llm.pii_labelers import LABELERS, is_certain
from claimstar.sources.scratch import materialize

CORE_KINDS = tuple(pattern.kind for pattern in CANDIDATE_PATTERNS if pattern.core)
MIN_PROBABILITY = 0.6
# L2 penalty, scaled by the number of candidates with each feature so that its strength is independent of corpus size.
RIDGE = 0.002
TOLERANCE = 1e-8


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeler accuracies and the classifier weight for each feature seen in training."""

    labelers: LabelModel
    weights: Mapping[str, float]

    def probability(self, features: Column) -> Column:
        """Return the probability that a candidate with these features is PII."""
        weight_map = from_json(lit(json.dumps(self.weights)), "map<string, double>")
        return logistic(
            aggregate(
                features,
                lit(0.0),
                lambda acc, feature: acc + zeroifnull(weight_map[feature]),
            )
        )


def train_pii_model(docs: DataFrame) -> PiiModel:
    """Train a model on all candidates in a corpus. If there are none, the model accepts only `certain` spans."""
    return _fit_model(_extract_candidate_features(docs))


def find_pii(
    docs: DataFrame,
    model: PiiModel | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return each row's `doc_id` and PII `spans` (kind, start, end, certain, probability), ordered by start.

    Well-formed email and IP addresses, card numbers that pass the Luhn check and international phone numbers are
    `certain` and always reported. Other spans must reach `min_probability`. Spans of different kinds may overlap.
    If no model is given, one is trained on `docs`. Null or empty text has no spans, duplicate rows are preserved,
    and empty input returns an empty DataFrame.
    """
    features_df = _extract_candidate_features(docs).select(
        "document.doc_id", "candidates"
    )
    if model is None:
        features_df = materialize(features_df, "pii-candidates")
        model = _fit_model(features_df)
    return features_df.select(
        "doc_id", _accepted_spans(model, min_probability).alias("spans")
    )


def redact_pii(
    docs: DataFrame,
    model: PiiModel | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Replace each `find_pii` span with a placeholder for its kind, such as `[EMAIL]`, keeping all rows and columns.

    Overlapping spans are merged and use the first span's placeholder. Null text and text without PII are unchanged.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [text and _redact(text, text_spans) for text, text_spans in pairs],
            pa.string(),
        )

    # Explode a single-element array so the optimizer does not inline the detection expression at every reference.
    accepted = _accepted_spans(model or train_pii_model(docs), min_probability)
    spans_df = _extract_candidate_features(docs).select(
        "document", explode(array(accepted)).alias("spans")
    )
    text = col("document.text")
    redacted = coalesce(redact(when(size("spans") > 0, text), "spans"), text)
    return spans_df.select(
        col("document").withField("text", redacted).alias("document")
    ).select("document.*")


def _extract_candidate_features(docs: DataFrame) -> DataFrame:
    """Return each row as a `document` struct, plus its `candidates` with their votes and features."""

    def featurize(span: Column) -> Column:
        def with_votes(votes: Column) -> Column:
            derived = (
                is_certain(span).alias("certain"),
                votes.alias("votes"),
                _build_features(span, votes).alias("features"),
            )
            return struct(*_fields(span, "kind", "start", "end"), *derived)

        return let(
            array(*(labeler.vote(span) for labeler in LABELERS.values())), with_votes
        )

    candidates_df = docs.select(
        struct("*").alias("document"),
        extract_candidates(text_or_empty()).alias("candidates"),
    )
    return candidates_df.withColumn("candidates", transform("candidates", featurize))


def _fields(span: Column, *names: str) -> list[Column]:
    return [span[name].alias(name) for name in names]


def _build_features(span: Column, votes: Column) -> Column:
    """Build feature names for the votes cast, span length and adjacent character classes, prefixed by span kind."""

    def classify_char(character: Column) -> Column:
        return (
            when(character.rlike(r"\p{L}"), "word")
            .when(character.rlike(r"\d"), "number")
            .otherwise("other")
        )

    features = [
        lit("any"),
        concat(lit("length="), least(floor(length(span.value) / 8), lit(3))),
        concat(lit("follows="), classify_char(right(rtrim(span.before), lit(1)))),
        concat(lit("precedes="), classify_char(left(ltrim(span.after), lit(1)))),
        *(
            when(votes[index] != 0, concat(lit(f"{name}="), votes[index]))
            for index, name in enumerate(LABELERS)
        ),
    ]
    return transform(
        array_compact(array(*features)),
        lambda feature: concat_ws(":", span.kind, feature),
    )


def _fit_model(features_df: DataFrame) -> PiiModel:
    groups = sorted(
        features_df.select(inline("candidates"))
        .groupBy("votes", "features")
        .count()
        .collect()
    )
    pattern_counts: Counter[tuple[int, ...]] = Counter()
    for votes, _, count in groups:
        pattern_counts[tuple(votes)] += count
    # Use a neutral prior: the positive rate depends on how permissive each regex is, so it does not carry across them.
    label_model = fit_label_model(
        pattern_counts,
        {name: labeler.belief for name, labeler in LABELERS.items()},
        prior=0.5,
    )
    return PiiModel(
        label_model,
        _fit_classifier([group for group in groups if any(group.votes)], label_model),
    )


def _fit_classifier(groups: Sequence[Row], label_model: LabelModel) -> dict[str, float]:
    """Fit an L2-regularized logistic regression to soft labels using Newton's method."""
    feature_names = sorted({feature for group in groups for feature in group.features})
    design_matrix = np.zeros((len(groups), len(feature_names)))
    for row, group in zip(design_matrix, groups):
        row[np.searchsorted(feature_names, group.features)] = 1
    counts = np.array([group["count"] for group in groups], float)
    labels = np.array([label_model.posterior(group.votes) for group in groups])
    penalties = RIDGE * (counts @ design_matrix)
    weights = np.zeros(len(feature_names))
    predictions = np.full(len(groups), 0.5)
    while groups:
        gradient = (
            design_matrix.T @ (counts * (predictions - labels)) + penalties * weights
        )
        hessian = design_matrix.T * (
            counts * predictions * (1 - predictions)
        ) @ design_matrix + np.diag(penalties)
        weights -= np.linalg.solve(hessian, gradient)
        previous = predictions
        predictions = 1 / (1 + np.exp(-design_matrix @ weights))
        if np.abs(predictions - previous).max() < TOLERANCE:
            break
    return dict(zip(feature_names, weights.tolist()))


def _accepted_spans(model: PiiModel, min_probability: float) -> Column:
    def score(span: Column) -> Column:
        probability = model.probability(span.features).alias("probability")
        return struct(*_fields(span, "kind", "start", "end", "certain"), probability)

    return F.filter(
        transform("candidates", score),
        lambda span: span.certain | (span.probability >= min_probability),
    )


def _redact(text: str, spans: list[dict]) -> str:
    parts, offset = [], 0
    for span in spans:
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], f"[{span['kind'].upper()}]"]
        offset = max(offset, span["end"])
    return "".join([*parts, text[offset:]])

"""Expressions for evaluating named row-level rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Maps labels to SQL conditions, in order of precedence. A condition that evaluates to null does not match.
Rules = Mapping[str, str]


def quoted(text: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def first_match(rules: Rules) -> Column:
    """Return the label of the first matching rule, or null if none matches."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {quoted(label)}" for label, condition in rules.items()
    )
    return expr(f"CASE {when_clauses} END")


def all_matches(rules: Rules) -> Column:
    """Return the labels of all matching rules as an array."""
    labels = ", ".join(
        f"if({condition}, {quoted(label)}, NULL)" for label, condition in rules.items()
    )
    return expr(f"array_compact(array({labels}))")


def any_match(rules: Rules) -> Column:
    """Return a filter predicate for rows that match at least one rule."""
    return expr(" OR ".join(f"({condition})" for condition in rules.values()))

"""Text spans: structs with `start` (inclusive) and `end` (exclusive) offsets in code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from claimstar.llm.expressions import let, cumulative_sums


def find_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as (start, end, value). `pattern` must not match an empty string."""

    def build_span(value: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        end_offsets = cumulative_sums(
            zip_with(gaps, matches, lambda gap, value: length(gap) + length(value))
        )
        return zip_with(
            matches, when(size(matches) > 0, end_offsets).otherwise(array()), build_span
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries. The spans must have a `kind` field."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def count_kind(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return size(F.filter(spans, lambda span: span.kind == kind)).cast("long")

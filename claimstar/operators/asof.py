"""Forward as-of join, for which Spark has no built-in operator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, last, lit, struct, xxhash64

from claimstar.operators.joins import lookup_join, prefilter_by_keys, union_all
from claimstar.sources.scratch import materialize


def asof_join_forward(
    df: DataFrame, events: DataFrame, keys: Sequence[str], date_column: str
) -> DataFrame:
    """Join each row to the first event with the same keys on a strictly later date, added as the struct `next`.

    Same-day ties are broken by the remaining event columns. Both sides are read once and aggregated to one row per key
    and date, so window partitions are bounded by the number of dates and row-event pairs are never enumerated.
    """
    df = materialize(df, "asking-rows")
    key_hash = xxhash64(*keys).alias("_keys")
    candidate_events = prefilter_by_keys(
        events.select("*", key_hash), df.select(key_hash), "_keys"
    )

    payload_columns = [
        name for name in events.columns if name not in (*keys, date_column)
    ]
    probe_rows = df.select(*keys, date_column, lit(1).alias("asked"))
    event_rows = candidate_events.select(
        *keys, date_column, struct(date_column, *payload_columns).alias("event")
    )
    grouped = union_all([probe_rows, event_rows]).groupBy(*keys, date_column)
    timeline = grouped.agg(count("asked").alias("asked"), F.min("event").alias("event"))

    lookahead_window = (
        Window.partitionBy(*keys)
        .orderBy(desc(date_column))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_next = timeline.select(
        *keys,
        date_column,
        "asked",
        last("event", ignorenulls=True).over(lookahead_window).alias("next"),
    )
    # Keep dates with multiple rows even if they have no next event, so hot keys can be detected from this table.
    next_events = materialize(
        with_next.where("asked > 1 OR asked = 1 AND next IS NOT NULL"), "next-events"
    )
    return lookup_join(
        df,
        next_events.drop("asked"),
        [*keys, date_column],
        "left",
        key_source=next_events,
        key_count="asked",
    )

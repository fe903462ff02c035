"""Thirteen measures that can be grouped by any attributes and filtered by any slicers.

Most measures use their row's filter context, which consists of the slicers and the row's group-by values. The others
ignore or shift one filter:

* `paid_claims` and `pending_claims` ignore the status, so a row of denied claims still shows the paid count.
* `share_of_denied_dollars` divides by a total that ignores all denial reason filters.
* `prior_rate` shifts the row's dates back a month, so January uses December even with a slicer on the year.

Each evaluation scans the fact table once: claims are pre-aggregated into cells that retain the attributes some measure
ignores, and each measure then sums the cells in its scope.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct, when, zeroifnull

from claimstar.functions.numbers import fraction, fraction_or_zero, money_total
from claimstar.model.calendar import (
    pad_to_full_years,
    shift_to_prior_month,
    with_period_starts,
)
from claimstar.model.star import (
    TOTALS,
    Slicers,
    Star,
    get_dimension_attributes,
    validate_slicers,
    matches,
)
from claimstar.operators.joins import union_all
from claimstar.schema import DIM_DATE, DIM_DENIAL_REASON, MIN_CLAIMS
from claimstar.sources.scratch import materialize_summary
from claimstar.sources.tables import create_arrow_dataframe


class Scope(Enum):
    """The filter context of an aggregate, relative to its output row."""

    OWN = frozenset()
    ANY_STATUS = frozenset({"claim_status"})
    ANY_REASON = frozenset(get_dimension_attributes(DIM_DENIAL_REASON))
    MONTH_EARLIER = frozenset(get_dimension_attributes(DIM_DATE))

    @property
    def attributes(self) -> frozenset[str]:
        """The attributes whose filters this scope ignores or shifts."""
        return self.value


class Term(NamedTuple):
    """An input to a measure: one of the `TOTALS`, evaluated in a scope."""

    total: str
    scope: Scope = Scope.OWN


TERMS = {
    **{name: Term(name) for name in TOTALS},
    "any_status_paid": Term("paid", Scope.ANY_STATUS),
    "any_status_pending": Term("pending", Scope.ANY_STATUS),
    "any_reason_denied_billed": Term("denied_billed", Scope.ANY_REASON),
    "earlier_claims": Term("claims", Scope.MONTH_EARLIER),
    "earlier_denials": Term("denials", Scope.MONTH_EARLIER),
}


@dataclass(frozen=True)
class Measure:
    """A formula and the `TERMS` that it takes as arguments."""

    formula: Callable[..., Column]
    terms: tuple[str, ...]


# Names from `MEASURES`, or custom measures keyed by output column name.
Measures = Sequence[str] | Mapping[str, Measure]


def rate_with_min_volume(
    denials: str, claims: str, min_claims: int = MIN_CLAIMS
) -> Column:
    """Return the denial rate, or null if there are fewer than `min_claims` claims."""
    return when(col(claims) >= min_claims, fraction(denials, claims))


def _rate_change(
    denials: str, claims: str, earlier_denials: str, earlier_claims: str
) -> Column:
    return fraction_or_zero(denials, claims) - fraction_or_zero(
        earlier_denials, earlier_claims
    )


MEASURES = {
    "total_claims": Measure(zeroifnull, ("claims",)),
    "denied_claims": Measure(zeroifnull, ("denials",)),
    "denial_rate": Measure(fraction_or_zero, ("denials", "claims")),
    "paid_claims": Measure(zeroifnull, ("any_status_paid",)),
    "pending_claims": Measure(zeroifnull, ("any_status_pending",)),
    "total_billed": Measure(money_total, ("billed",)),
    "total_denied_billed": Measure(money_total, ("denied_billed",)),
    "total_paid": Measure(money_total, ("payments",)),
    "avg_days_to_payment": Measure(fraction, ("payment_days", "dated_payments")),
    "prior_rate": Measure(fraction, ("earlier_denials", "earlier_claims")),
    "mom_change": Measure(
        _rate_change, ("denials", "claims", "earlier_denials", "earlier_claims")
    ),
    "share_of_denied_dollars": Measure(
        fraction_or_zero, ("denied_billed", "any_reason_denied_billed")
    ),
    "rate_min_volume": Measure(rate_with_min_volume, ("denials", "claims")),
}

# The denominators of two measures, for report pages that show them alongside the ratio.
SUPPORTING_MEASURES = {
    "prior_claims": Measure(zeroifnull, ("earlier_claims",)),
    "all_reasons_denied_billed": Measure(money_total, ("any_reason_denied_billed",)),
}

CORE_MEASURES = (
    "total_claims",
    "denied_claims",
    "denial_rate",
    "paid_claims",
    "pending_claims",
    "total_billed",
    "total_denied_billed",
    "total_paid",
    "avg_days_to_payment",
)


def evaluate(
    star: Star,
    measures: Measures,
    by: Sequence[str] = (),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Evaluate measures for each `by` group with a claim matching the slicers, or as a grand total if `by` is empty.

    Measures can override `slicers`, but never filters already applied to `star`.
    """
    return evaluate_levels(star, measures, [by], slicers).drop("level")


def evaluate_levels(
    star: Star,
    measures: Measures,
    levels: Sequence[Sequence[str]],
    slicers: Slicers | None = None,
) -> DataFrame:
    """Evaluate measures over several grouping sets at once, such as detail rows and their totals.

    `level` is the index of a row's grouping set in `levels`. Attributes outside that set are null.
    """
    resolved = _resolve_measures(measures)
    required_terms = [
        "claims",
        *(term for measure in resolved.values() for term in measure.terms),
    ]
    request = _EvaluationRequest(
        {name: TERMS[name] for name in required_terms}, levels, slicers or {}
    )

    star = star.sliced(request.binding_slicers)
    cells = (
        _aggregate_cells_with_prior(star, request)
        if Scope.MONTH_EARLIER in request.scopes
        else _aggregate_cells(star, request)
    )
    term_sums = _sum_terms(cells, request).where(
        (col("claims") > 0) | col("level").isin(request.grand_totals)
    )
    return term_sums.select(
        "level",
        *request.by,
        *(
            measure.formula(*measure.terms).alias(name)
            for name, measure in resolved.items()
        ),
    )


def _resolve_measures(measures: Measures) -> Mapping[str, Measure]:
    if isinstance(measures, Mapping):
        return measures
    available = MEASURES | SUPPORTING_MEASURES
    if unknown := [name for name in measures if name not in available]:
        raise ValueError(f"unknown measures {unknown}; choose from {list(available)}")
    return {name: available[name] for name in measures}


class _EvaluationRequest:
    """The terms, grouping sets and slicers of one evaluation, with the grain and filters derived from them."""

    def __init__(
        self,
        terms: Mapping[str, Term],
        levels: Sequence[Sequence[str]],
        slicers: Slicers,
    ) -> None:
        validate_slicers(slicers)
        if len({frozenset(level) for level in levels}) < len(levels):
            raise ValueError("each grouping can be given only once")
        self.terms = terms
        self.levels = levels
        self.scopes = {term.scope for term in terms.values()}
        self.totals = list(dict.fromkeys(term.total for term in terms.values()))
        self.by = list(dict.fromkeys(name for level in levels for name in level))
        self.grand_totals = [index for index, level in enumerate(levels) if not level]

        # Slicers that apply to every term filter the claims directly. The rest are deferred until after pre-aggregation.
        relaxed_attributes = {
            name for scope in self.scopes for name in scope.attributes
        }
        self.binding_slicers = {
            name: values
            for name, values in slicers.items()
            if name not in relaxed_attributes
        }
        self.relaxed_slicers = {
            name: values
            for name, values in slicers.items()
            if name in relaxed_attributes
        }
        self.grain = list(dict.fromkeys([*self.by, *self.relaxed_slicers]))

    @property
    def own_use_at_every_level(self) -> str:
        structs = (
            f"struct({index} AS level, false AS is_earlier)"
            for index in range(len(self.levels))
        )
        return f"array({', '.join(structs)})"


def _aggregate_cells(star: Star, request: _EvaluationRequest) -> DataFrame:
    """Aggregate totals at the request's grain and replicate them for each `level`."""
    return star.totals(request.grain, request.totals).selectExpr(
        "*", f"inline({request.own_use_at_every_level})"
    )


def _aggregate_cells_with_prior(star: Star, request: _EvaluationRequest) -> DataFrame:
    """Like `_aggregate_cells`, but also emit each period's prior-month daily totals, flagged `is_earlier`."""
    if "service_date" in (*request.grain, *request.binding_slicers):
        raise ValueError(
            "use date_key rather than service_date to compare with the prior period"
        )
    date_periods = _map_dates_to_periods(star, request)
    non_date_grain = [
        name for name in request.grain if name not in Scope.MONTH_EARLIER.attributes
    ]
    if non_date_grain == request.grain:
        # No calendar attribute is requested, so claims dated outside the calendar still count toward their own group.
        uses_expr = f"coalesce(uses, {request.own_use_at_every_level})"
    else:
        uses_expr = "uses"
        star = star.served_between(
            *date_periods.selectExpr("min(service_date)", "max(service_date)").first()
        )
    daily_totals = star.totals([*non_date_grain, "service_date"], request.totals)
    return daily_totals.join(date_periods, "service_date", "left").selectExpr(
        *daily_totals.columns, f"inline({uses_expr})"
    )


def _map_dates_to_periods(star: Star, request: _EvaluationRequest) -> DataFrame:
    """Map each service date to `uses`, a small array of the levels and periods it contributes to as current or prior.

    Periods are computed on a gap-free calendar. Dates missing from the actual calendar are dropped afterwards.
    """
    date_attributes = Scope.MONTH_EARLIER.attributes
    calendar = star.members(DIM_DATE)
    date_slicers = {
        name: values
        for name, values in request.relaxed_slicers.items()
        if name in date_attributes
    }
    selected_days = with_period_starts(pad_to_full_years(calendar)).where(
        matches(date_slicers)
    )
    level_mappings = []
    for index, level in enumerate(request.levels):
        period_columns = [name for name in level if name in date_attributes]
        current = selected_days.selectExpr(
            "date_key AS service_date",
            f"{index} AS level",
            "false AS is_earlier",
            *period_columns,
        )
        prior = shift_to_prior_month(selected_days, period_columns).selectExpr(
            "earlier_date", str(index), "true", *period_columns
        )
        level_mappings.append(current.union(prior))
    mappings = union_all(level_mappings).join(
        calendar.selectExpr("date_key AS service_date"), "service_date", "left_semi"
    )
    date_periods = mappings.groupBy("service_date").agg(
        collect_list(struct(*mappings.columns[1:])).alias("uses")
    )
    return materialize_summary(date_periods, "uses-of-days")


def _sum_terms(cells: DataFrame, request: _EvaluationRequest) -> DataFrame:
    """Aggregate cells to one row per level and group, with one column per term."""

    def build_scope_filter(scope: Scope) -> Column:
        # Calendar slicers were already applied when mapping dates to periods.
        ignored_attributes = scope.attributes | Scope.MONTH_EARLIER.attributes
        active_slicers = {
            name: values
            for name, values in request.relaxed_slicers.items()
            if name not in ignored_attributes
        }
        return matches(active_slicers) & (
            col("is_earlier") == (scope is Scope.MONTH_EARLIER)
        )

    def build_grouping_column(name: str) -> Column:
        level_indices = [
            index for index, level in enumerate(request.levels) if name in level
        ]
        if len(level_indices) == len(request.levels):
            return col(name)
        return when(col("level").isin(level_indices), col(name)).alias(name)

    # Emit a grand total row even when there are no claims.
    if request.grand_totals:
        cells = union_all(
            [
                cells,
                create_arrow_dataframe(
                    cells.sparkSession, zip(request.grand_totals), "level int"
                ),
            ]
        )
    scope_filters = {scope: build_scope_filter(scope) for scope in request.scopes}
    sums = cells.groupBy("level", *map(build_grouping_column, request.by)).agg(
        *(
            F.sum(when(scope_filters[term.scope], col(term.total))).alias(name)
            for name, term in request.terms.items()
        )
    )

    # To ignore a group-by attribute, sum over a window that holds one row per status or denial reason.
    scope_windows = {
        scope: Window.partitionBy(
            "level", *(name for name in request.by if name not in scope.attributes)
        )
        for scope in (Scope.ANY_STATUS, Scope.ANY_REASON)
        if scope.attributes.intersection(request.by)
    }
    return sums.withColumns(
        {
            name: F.sum(name).over(scope_windows[term.scope])
            for name, term in request.terms.items()
            if term.scope in scope_windows
        }
    )

"""The star schema: the claims fact table and its five dimensions, with grouping and filtering on any attribute."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, expr, lit

from claimstar.model.calendar import PERIOD_STARTS, with_period_starts
from claimstar.operators.joins import fits_broadcast, lookup_join
from claimstar.schema import (
    DIM_DATE,
    DIM_DENIAL_REASON,
    DIMENSIONS,
    FACT_CLAIMS,
    NO_DENIAL_CODE,
    NO_DENIAL_REASON,
    TEXT,
    Dimension,
)
from claimstar.sources.tables import create_arrow_dataframe, read_table

# Maps each attribute to its allowed values. A claim must match one value of every slicer.
Slicers = Mapping[str, Sequence]

# The fact table's partition column in the warehouse.
SERVICE_MONTH = "service_month"

# A derived claim attribute, computed at query time.
DAYS_TO_PAYMENT = "days_to_payment"

IS_PAID = "claim_status = 'Paid'"
IS_DECIDED = "claim_status IN ('Paid', 'Denied')"

# The per-claim expression for each total. All totals are additive, so they can be aggregated in multiple stages.
TOTALS = {
    "claims": "1",
    "denials": "if(is_denied = 1, 1, 0)",
    "paid": "if(claim_status = 'Paid', 1, 0)",
    "pending": "if(claim_status = 'Pending', 1, 0)",
    "billed": "billed_amount",
    "denied_billed": "if(is_denied = 1, billed_amount, NULL)",
    "denied_billed_squares": "if(is_denied = 1, pow(billed_amount, 2), NULL)",
    "allowed": "allowed_amount",
    "payments": "paid_amount",
    "payment_days": "if(claim_status = 'Paid', datediff(paid_date, submitted_date), NULL)",
    "dated_payments": "if(claim_status = 'Paid' AND paid_date IS NOT NULL, 1, 0)",
}

# High-cardinality attributes: combined with a dimension key, each is nearly unique per claim.
_FINE_GRAINED_ATTRIBUTES = frozenset(
    "claim_key claim_id patient_id date_key service_date submitted_date paid_date "
    "billed_amount allowed_amount paid_amount".split()
)

# Maps each attribute to its dimension. Keys that are also fact table columns need no join.
_DIMENSION_BY_ATTRIBUTE = {
    **{
        name: dimension
        for dimension in DIMENSIONS
        for name in dimension.columns
        if name not in FACT_CLAIMS.columns
    },
    **dict.fromkeys(PERIOD_STARTS, DIM_DATE),
}


def get_dimension_attributes(dimension: Dimension) -> set[str]:
    """Return a dimension's attribute names, including its key."""
    return {
        dimension.key,
        *(name for name, dim in _DIMENSION_BY_ATTRIBUTE.items() if dim is dimension),
    }


def get_required_dimensions(attributes: Iterable[str]) -> list[Dimension]:
    """Return the dimensions that must be joined to resolve the given attributes."""
    names = set(attributes)
    if (
        unknown := names
        - _DIMENSION_BY_ATTRIBUTE.keys()
        - FACT_CLAIMS.columns.keys()
        - {DAYS_TO_PAYMENT}
    ):
        raise ValueError(
            f"unknown attributes {sorted(unknown)}; choose from {[*FACT_CLAIMS.columns, *_DIMENSION_BY_ATTRIBUTE]}"
        )
    return [
        dimension
        for dimension in DIMENSIONS
        if any(_DIMENSION_BY_ATTRIBUTE.get(name) is dimension for name in names)
    ]


def validate_slicers(slicers: Slicers) -> None:
    """Raise `TypeError` if a slicer is a bare string, which would otherwise be treated as a list of characters."""
    for name, values in slicers.items():
        if isinstance(values, str):
            raise TypeError(f"slicer {name} needs a list of values")


def matches(slicers: Slicers) -> Column:
    """Build a predicate that is true for rows matching all slicers."""
    conditions = (col(name).isin(*values) for name, values in slicers.items())
    return reduce(lambda left, right: left & right, conditions, lit(True))


def with_weekend_flag(calendar: DataFrame) -> DataFrame:
    """Convert the source files' `is_weekend` string to 1 for exactly `True` and 0 otherwise."""
    if calendar.schema["is_weekend"].dataType != TEXT:
        return calendar
    return calendar.withColumn("is_weekend", expr("if(is_weekend = 'True', 1, 0)"))


def with_no_denial_member(reasons: DataFrame) -> DataFrame:
    """Add the "no denial" sentinel row, replacing any existing row with the same code."""
    sentinel = create_arrow_dataframe(
        reasons.sparkSession, [NO_DENIAL_REASON], DIM_DENIAL_REASON.schema
    )
    return reasons.where(col("denial_code") != NO_DENIAL_CODE).unionByName(sentinel)


def normalize_dimension(dimension: Dimension, df: DataFrame) -> DataFrame:
    """Convert a full dimension table to its warehouse format. This is idempotent."""
    if dimension is DIM_DATE:
        return with_weekend_flag(df)
    return with_no_denial_member(df) if dimension is DIM_DENIAL_REASON else df


@dataclass(frozen=True)
class Star:
    """A view of the claims filtered by slicers and conditions. `read` loads a table by name, like `Warehouse.read`.

    Only the dimensions a query references are joined. Claims with no match in a joined dimension are excluded.
    """

    read: Callable[[str], DataFrame]
    slicers: Slicers = field(default_factory=dict)
    conditions: tuple[str, ...] = ()
    required: tuple[Dimension, ...] = ()
    is_summed: bool = False

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Star:
        """Create a `Star` from the tables in a folder."""
        tables = {table.name: table for table in (FACT_CLAIMS, *DIMENSIONS)}
        return cls(cache(lambda name: read_table(spark, folder, tables[name])))

    def with_fact(self, df: DataFrame, is_summed: bool = False) -> Star:
        """Return an unfiltered `Star` with the same dimensions over `df`: claims, or keys with pre-aggregated `TOTALS`."""
        return Star(
            lambda name: df if name == FACT_CLAIMS.name else self.read(name),
            is_summed=is_summed,
        )

    def where(self, condition: str) -> Star:
        """Filter claims by a SQL condition on the fact table's columns."""
        return replace(self, conditions=(*self.conditions, condition))

    def matching(self, dimensions: Iterable[Dimension]) -> Star:
        """Keep claims with a match in every given dimension, whether or not a query references it."""
        return replace(self, required=(*self.required, *dimensions))

    def served_between(
        self, start_date: date | str | None, end_date: date | str | None
    ) -> Star:
        """Filter claims to a service date range, using predicates that allow partition and row group pruning."""
        if start_date is None or end_date is None:
            return self.where("false")
        star = self.where(
            f"service_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
        )
        if SERVICE_MONTH in self.read(FACT_CLAIMS.name).columns:
            return star.where(
                f"{SERVICE_MONTH} BETWEEN trunc(DATE '{start_date}', 'month') AND DATE '{end_date}'"
            )
        return star

    def sliced(self, slicers: Slicers) -> Star:
        """Filter claims by additional slicers. A calendar slicer also limits the scan to its date range."""
        validate_slicers(slicers)
        merged = dict(self.slicers)
        for name, values in slicers.items():
            merged[name] = [
                value for value in values if value in merged.get(name, values)
            ]
        star = replace(self, slicers=merged).matching(get_required_dimensions(slicers))
        if DIM_DATE not in get_required_dimensions(slicers):
            return star
        return star.served_between(
            *star.members(DIM_DATE).selectExpr("min(date_key)", "max(date_key)").first()
        )

    def members(self, dimension: Dimension) -> DataFrame:
        """Return the rows of a dimension that match its slicers."""
        df = normalize_dimension(dimension, self.read(dimension.name))
        return self._apply_slicers(
            with_period_starts(df) if dimension is DIM_DATE else df, dimension
        )

    def claims(self, attributes: Sequence[str] = (), how: str = "inner") -> DataFrame:
        """Return one row per claim with the fact columns and given attributes. A left join keeps unmatched claims."""
        joined = self._join(
            self._fact(), self._dimensions_for(attributes), attributes, how
        )
        return joined.selectExpr(*dict.fromkeys([*FACT_CLAIMS.columns, *attributes]))

    def totals(self, by: Sequence[str], totals: Sequence[str]) -> DataFrame:
        """Aggregate the named `TOTALS` by the given attributes. A monetary sum over no claims is null.

        Only partial sums are shuffled. If a dimension is the only one needed, or too large to broadcast, claims are
        pre-aggregated by its key before the join, which reduces a hot key to a single row and avoids skew.
        Multiple small dimensions are joined first, since grouping by all their keys would barely reduce the row count.
        At a fine grain such as patient or day, all dimensions are joined first, with hot keys salted for large ones.
        """
        dimensions = self._dimensions_for(by)
        deferred_dims = [
            dim
            for dim in dimensions
            if len(dimensions) == 1 or not fits_broadcast(self.read(dim.name))
        ]
        if _FINE_GRAINED_ATTRIBUTES.intersection(by):
            deferred_dims = []
        df = self._join(
            self._fact(), [dim for dim in dimensions if dim not in deferred_dims], by
        )

        keys = [
            name
            for name in by
            if _DIMENSION_BY_ATTRIBUTE.get(name) not in deferred_dims
        ] + [dim.fact_column for dim in deferred_dims]
        agg_exprs = (
            expr(f"sum({name if self.is_summed else TOTALS[name]}) AS {name}")
            for name in totals
        )
        sums = df.groupBy(*dict.fromkeys(keys)).agg(*agg_exprs)
        if not deferred_dims:
            return sums
        if len(deferred_dims) == 1:
            joined = sums.join(
                self._attributes(deferred_dims[0], by), deferred_dims[0].fact_column
            )
        else:
            joined = self._join(sums, deferred_dims, by)
        return joined.groupBy(*by).agg(
            *(expr(f"sum({name}) AS {name}") for name in totals)
        )

    def _dimensions_for(self, attributes: Sequence[str]) -> list[Dimension]:
        """Return dimensions in join order. Provider is last because it may need a shuffle, cheaper on fewer rows."""
        required_dims = {*self.required, *get_required_dimensions(attributes)}
        return [
            dimension
            for dimension in reversed(DIMENSIONS)
            if dimension in required_dims
        ]

    def _fact(self) -> DataFrame:
        df = reduce(
            lambda acc, condition: acc.where(condition),
            self.conditions,
            self.read(FACT_CLAIMS.name),
        )
        if not self.is_summed:
            df = df.withColumn(DAYS_TO_PAYMENT, datediff("paid_date", "submitted_date"))
        return self._apply_slicers(df, None)

    def _apply_slicers(self, df: DataFrame, dimension: Dimension | None) -> DataFrame:
        slicers = {
            name: values
            for name, values in self.slicers.items()
            if _DIMENSION_BY_ATTRIBUTE.get(name) is dimension
        }
        return df.where(matches(slicers)) if slicers else df

    def _attributes(self, dimension: Dimension, attributes: Sequence[str]) -> DataFrame:
        dim_columns = [
            name
            for name in attributes
            if _DIMENSION_BY_ATTRIBUTE.get(name) is dimension
        ]
        return self.members(dimension).selectExpr(
            f"{dimension.key} AS {dimension.fact_column}", *dim_columns
        )

    def _join(
        self,
        df: DataFrame,
        dimensions: Sequence[Dimension],
        attributes: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        for dimension in dimensions:
            dim_df = self._attributes(dimension, attributes)
            join_type = "inner" if dimension in self.required else how
            df = lookup_join(
                df, dim_df, [dimension.fact_column], join_type, key_source=self._fact()
            )
        return df

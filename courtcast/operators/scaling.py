"""Prune measures with missing values and apply min-max scaling."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.functions.arrays import double_array_literal
from courtcast.schema import measure_columns, quoted
from courtcast.sources.tables import create_small_df

# Maps each feature name to its (min, max), in column order.
Bounds = dict[str, tuple[float, float]]
# Bounds that make scaling a no-op.
IDENTITY_BOUNDS = (0.0, 1.0)
# Narrow scans of disjoint columns read no more data than one wide scan, but compile to tight loops.
COLUMNS_PER_SCAN = 17


class ValueRange(NamedTuple):
    """A measure's value range. ``low`` and ``high`` are None if it has no values."""

    low: float | None
    high: float | None
    is_complete: bool


def compute_measure_ranges(
    games: DataFrame, measures: Sequence[str] | None = None
) -> dict[str, ValueRange]:
    """Compute each measure's range and completeness in one pass. Null and NaN count as missing."""
    measures = measure_columns(games) if measures is None else measures

    def profile_batch(indices: Sequence[int]) -> DataFrame:
        value_exprs = [
            f"nanvl(double({quoted(measures[i])}), NULL) AS x{i}" for i in indices
        ]
        range_exprs = [
            f"({i}, min(x{i}), max(x{i}), count(x{i}) = count(*))" for i in indices
        ]
        return games.selectExpr(*value_exprs).selectExpr(
            f"inline(array({', '.join(range_exprs)}))"
        )

    scans = [
        profile_batch(indices)
        for indices in batched(range(len(measures)), COLUMNS_PER_SCAN)
    ]
    rows = reduce(DataFrame.union, scans).collect() if scans else []
    return {
        measures[index]: ValueRange(*range_fields)
        for index, *range_fields in sorted(rows)
    }


def compute_feature_bounds(games: DataFrame) -> Bounds:
    """Return bounds for the measures used as features: those with no missing values."""
    ranges = compute_measure_ranges(games).items()
    return {
        name: (r.low, r.high)
        for name, r in ranges
        if r.is_complete and r.low is not None
    }


def compute_observed_bounds(
    games: DataFrame, measures: Sequence[str] | None = None
) -> Bounds:
    """Return bounds for every measure with at least one non-missing value."""
    ranges = compute_measure_ranges(games, measures).items()
    return {name: (r.low, r.high) for name, r in ranges if r.low is not None}


def scale_to_unit_range(
    values: Column | str, names: Sequence[str], bounds: Bounds
) -> Column:
    """Min-max scale an array of the measures in ``names`` to [0, 1].

    Constant measures become 0 and measures without bounds become null. Out-of-range values,
    such as those in rows added after the bounds were computed, are not clipped.
    """
    min_values = double_array_literal(
        bounds[name][0] if name in bounds else None for name in names
    )
    spans = double_array_literal(
        bounds[name][1] - bounds[name][0] if name in bounds else None for name in names
    )

    def scale_element(value: Column, i: Column) -> Column:
        shifted = value - F.get(min_values, i)
        span = F.get(spans, i)
        return F.coalesce(
            F.try_divide(shifted, span), F.when(F.isnotnull(shifted), 0.0)
        )

    return F.transform(values, scale_element)


def bounds_to_df(spark: SparkSession, bounds: Bounds) -> DataFrame:
    """Convert bounds to a DataFrame for storage alongside the scaled data."""
    rows = [
        (i, name, low, high) for i, (name, (low, high)) in enumerate(bounds.items())
    ]
    schema = "feature_idx int, feature string, min_value double, max_value double"
    return create_small_df(spark, rows, schema).coalesce(1)


def bounds_from_df(df: DataFrame) -> Bounds:
    """Collect bounds from a DataFrame created by :func:`bounds_to_df`."""
    return {row.feature: (row.min_value, row.max_value) for row in sorted(df.collect())}

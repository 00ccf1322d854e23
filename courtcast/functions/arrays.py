"""Helpers for array column expressions."""

from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

from courtcast.schema import quoted


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return F.get(F.transform(F.array(value), lambda bound: func(bound)), 0)


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator to block predicate pushdown, which would re-evaluate it."""
    return F.explode(F.array(value))


def cache_expression(builder: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder by its constant arguments, per Spark application.

    Building a large expression takes thousands of JVM calls, which each micro-batch would repeat.
    """
    cached_builder = lru_cache(maxsize=16)(lambda _, *args: builder(*args))
    return wraps(builder)(
        lambda *args: cached_builder(SparkContext.getOrCreate(), *args)
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of ``values`` using ``combine``.

    The stride doubles on each pass. Appending to an array instead would copy it for each element.
    """

    def scan_pass(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: F.coalesce(combine(F.get(acc, i - stride), value), value),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(
            F.transform(levels, lambda n: F.pow(2, n).cast("int")), array, scan_pass
        )

    return bind_once(values, scan)


def nesting_levels(deltas: Column) -> Column:
    """Return the nesting depth at each delta, where 1 opens a level and -1 closes it.

    The opening and closing elements both count as inside that level.
    """

    def compute_levels(array: Column) -> Column:
        depths = prefix_scan(array, lambda a, b: a + b)
        return F.zip_with(
            depths, array, lambda depth, delta: depth - F.least(delta, F.lit(0))
        )

    return bind_once(deltas, compute_levels)


def next_equal_positions(keys: Column) -> Column:
    """Return the index of each key's next occurrence, or null if it has none or the key is null."""

    def find_next_indices(sorted_entries: Column) -> Column:
        def find_next_index(entry: Column, i: Column) -> Column:
            next_entry = F.get(sorted_entries, i + 1)
            next_index = F.when(next_entry["key"] == entry["key"], next_entry["at"])
            return F.struct(entry["at"], next_index.alias("next"))

        return F.sort_array(F.transform(sorted_entries, find_next_index))["next"]

    indexed_keys = F.transform(
        keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))
    )
    return bind_once(F.sort_array(indexed_keys), find_next_indices)


def pack_numbers(columns: Sequence[str]) -> Column:
    """Pack numeric columns into one ``array<double>``, replacing NaN with null.

    One array is much cheaper to plan, sort and shuffle than dozens of columns.
    """
    values = ", ".join(f"double({quoted(name)})" for name in columns)
    return F.expr(
        f"transform(cast(array({values}) AS array<double>), x -> nanvl(x, NULL))"
    )


def double_array_literal(values: Iterable[float | None]) -> Column:
    """Build an ``array<double>`` literal without losing precision."""
    items = ", ".join(
        "NULL" if value is None else f"'{float(value)!r}'" for value in values
    )
    return F.expr(f"cast(array({items}) AS array<double>)")


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal in one JVM call rather than one per element."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    items = ", ".join(f"'{value}'" for value in escaped)
    return F.expr(f"cast(array({items}) AS array<string>)")

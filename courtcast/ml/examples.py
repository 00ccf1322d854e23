"""Labelled examples on Spark, and the aggregations that compute their summary statistics."""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtcast.ml.moments import Moments
from courtcast.operators.batches import aggregate_batches, to_matrix
from courtcast.operators.scaling import Bounds
from courtcast.sources.folders import materialize

logger = logging.getLogger(__name__)


class InsufficientHistoryError(ValueError):
    """Raised when there are too few seasons or rows for a train/test split."""


@dataclass(frozen=True)
class Summary:
    """Moments per group of examples. Groups can be merged into training sets without a rescan."""

    names: tuple[str, ...]
    by: tuple[str, ...]
    groups: dict[tuple[int, ...], Moments]

    def values(self, column: str) -> list[int]:
        """Return the distinct values of a grouping column in ascending order."""
        return sorted({key[self.by.index(column)] for key in self.groups})

    def where(self, column: str, predicate: Callable[[int], bool]) -> "Summary":
        """Filter to the groups whose value in ``column`` satisfies ``predicate``."""
        index = self.by.index(column)
        return replace(
            self, groups={k: m for k, m in self.groups.items() if predicate(k[index])}
        )

    def below(self, column: str, limit: int) -> "Summary":
        """Filter to the groups whose value in ``column`` is less than ``limit``."""
        return self.where(column, lambda value: value < limit)

    @cached_property
    def total(self) -> Moments | None:
        """The merged moments of all groups, or None if there are no examples."""
        group_moments = [self.groups[key] for key in sorted(self.groups)]
        return reduce(Moments.merged, group_moments) if group_moments else None

    @cached_property
    def bounds(self) -> Bounds:
        """The min/max bounds of the features that have no missing values."""
        if not self.total:
            return {}
        bounds = self.total.complete_bounds(self.names)
        if pruned := [name for name in self.names if name not in bounds]:
            logger.info("left out for missing values: %s", ", ".join(pruned))
        return bounds


@dataclass(frozen=True)
class Examples:
    """Rows with ``target`` and ``features``, an ``array<double>`` in the order of ``names``.

    Features are stored unscaled. Each model has its own bounds, so the same examples can be
    reused by models that prune and scale differently.
    """

    rows: DataFrame
    names: tuple[str, ...]

    def with_rows(self, df: DataFrame) -> "Examples":
        """Return a copy backed by ``df``, with the same feature names."""
        return replace(self, rows=df)

    def materialized(self, partition_by: str | None = None) -> "Examples":
        """Materialize the examples to avoid recomputation in jobs that scan them repeatedly."""
        return self.with_rows(materialize(self.rows, partition_by))

    def summarize(self, *by: str) -> Summary:
        """Compute moments in one pass, grouped by a few small, non-null integer columns."""

        def summarize_batch(batch: pa.RecordBatch) -> Iterator[tuple[tuple, tuple]]:
            for key, features, labels in iter_feature_groups(batch, by):
                yield key, tuple(Moments.of(features, labels))

        def merge(left: tuple, right: tuple) -> tuple:
            return tuple(Moments(*left).merged(Moments(*right)))

        groups = aggregate_batches(
            self.rows.select(*by, "features", "target"), summarize_batch, merge
        )
        return Summary(
            self.names, by, {key: Moments(*stats) for key, stats in groups.items()}
        )


def iter_feature_groups(
    batch: pa.RecordBatch, by: Sequence[str]
) -> Iterator[tuple[tuple[int, ...], np.ndarray, np.ndarray]]:
    """Group a batch by integer columns and yield each group's key, feature matrix and labels."""
    features = to_matrix(batch["features"])
    labels = batch["target"].to_numpy()
    columns = np.array([batch[name].to_numpy() for name in by]).reshape(
        len(by), len(batch)
    )
    keys, group_ids = np.unique(columns.T, axis=0, return_inverse=True)
    for group_id, key in enumerate(keys.tolist()):
        yield tuple(key), features[group_ids == group_id], labels[group_ids == group_id]

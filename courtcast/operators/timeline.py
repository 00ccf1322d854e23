"""Ordered window operations that stay parallel on skewed data.

A standard window sends each group to one task, and a hot key such as ``GUEST`` can hold a third of
the archive. A :class:`Timeline` samples the keys once and range-partitions oversized groups into
slices, each of which becomes its own window partition. Rows near a slice boundary are replicated
to the adjacent slice as overlap rows, so that every window frame is complete. The sample only
affects partitioning: results are exact and do not depend on it.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from courtcast.functions.arrays import bind_once
from courtcast.operators.batches import from_matrix, to_matrix
from courtcast.operators.joins import deduplicate_by_key
from courtcast.schema import quoted

# The window shuffle uses all cores, as long as the rows per task stay within these limits.
MIN_TASK_ROWS = 5_000
MAX_TASK_ROWS = 1_000_000
# Tasks sort in memory, so wide tables get fewer rows per task: about 80 MB of numeric data.
MAX_TASK_CELLS = 10_000_000
# Slices are assigned to tasks pseudo-randomly, so use many per task to balance the load.
SLICES_PER_TASK = 16
MIN_SLICE_ROWS = 10_000
# Spark config key that overrides the number of rows per slice.
SLICE_ROWS_SETTING = "spark.courtcast.sliceRows"
# Caps the sample size and the number of boundaries. Beyond this limit, slices grow instead.
MAX_SLICES = 50_000
SAMPLES_PER_SLICE = 200

# Slice ID for groups that are not split. It has no adjacent boundary, and so no overlap rows.
_UNSLICED = -1
_EXACT_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class _SliceBoundary(NamedTuple):
    # JSON with ``at``, the first key of a slice, and ``lend_from``, the key where its overlap
    # starts, early enough to fill a window.
    keys: str
    group_hash: int
    is_first_of_group: bool


@dataclass(frozen=True)
class Timeline:
    """A skew-aware window plan that groups rows on ``by`` and sorts them ascending on ``order``.

    Rows that match on all these columns are duplicates, and every operation deduplicates them.
    Operations accept any DataFrame with the same keys as the one the timeline was planned on.
    """

    by: tuple[str, ...]
    order: tuple[str, ...]
    window: int
    tasks: int
    slice_rows: int
    key_type: StructType | None = None
    cuts: tuple[_SliceBoundary, ...] = ()
    may_repeat: bool = True
    has_hot_copies: bool = False

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        window: int = 1,
        n_rows: int | None = None,
    ) -> "Timeline":
        """Plan slice boundaries for the groups in ``df``, for rolling means over ``window`` rows.

        Triggers a count unless ``n_rows`` is provided.
        """
        if window < 1:
            raise ValueError(f"a window needs at least one row, not {window}")
        spark = df.sparkSession
        n_rows = df.count() if n_rows is None else n_rows
        usable_cores = min(
            spark.sparkContext.defaultParallelism, n_rows // MIN_TASK_ROWS
        )
        n_cells = n_rows * len(df.columns)
        n_tasks = max(
            2, usable_cores, n_rows // MAX_TASK_ROWS, n_cells // MAX_TASK_CELLS
        )
        default_rows = max(n_rows // (n_tasks * SLICES_PER_TASK), MIN_SLICE_ROWS)
        slice_rows = max(
            int(spark.conf.get(SLICE_ROWS_SETTING, str(default_rows))),
            n_rows // MAX_SLICES,
        )
        timeline = cls(tuple(by), tuple(order), window, n_tasks, slice_rows)._typed(df)
        return timeline._cut(df) if n_rows > slice_rows else timeline

    def without_copies(self) -> "Timeline":
        """Return a timeline that skips deduplication, for the output of an earlier operation."""
        return replace(self, may_repeat=False)

    def narrowed(self, df: DataFrame, *extra_keys: str) -> "Timeline":
        """Like :meth:`without_copies`, for a subset of the rows or for additional grouping keys.

        Groups can only shrink, so ``df`` is resampled only if a group had to be split before.
        """
        timeline = replace(
            self, by=self.by + extra_keys, cuts=(), may_repeat=False
        )._typed(df)
        return timeline._cut(df) if self.cuts else timeline

    def with_next(self, df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        """Add lead columns, given as ``{output: input}``. They are null on a group's last row."""
        df, window_spec = self._arrange(df, self._lent_backwards)
        lead_columns = {
            name: F.lead(column).over(window_spec) for name, column in columns.items()
        }
        return _drop_overlap_rows(df.withColumns(lead_columns))

    def with_means(self, df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        """Add rolling means over the window ending at each row, given as ``{output: input}``.

        A mean is null unless the window is full and contains no null or NaN.
        """
        df, window_spec = self._arrange(df, self._lent_forwards)
        frame = window_spec.rowsBetween(1 - self.window, Window.currentRow)
        means = {}
        for name, column in columns.items():
            value = F.expr(f"nanvl(double({quoted(column)}), NULL)")
            is_full = F.count(value).over(frame) == self.window
            means[name] = F.when(is_full, F.avg(value).over(frame))
        return _drop_overlap_rows(df.withColumns(means))

    def with_array_means(
        self, df: DataFrame, name: str, column: str, only_full: bool = False
    ) -> DataFrame:
        """Like :meth:`with_means`, but element-wise over equal-length ``array<double>`` values.

        Spark sorts the rows and flags the full windows. NumPy does the aggregation, which is
        several times faster than one window aggregate per element. If ``name`` equals ``column``,
        Python returns the means without the inputs. ``only_full`` drops rows without a full window.
        """
        df, window_spec = self._arrange(df, self._lent_forwards)
        df = df.withColumn("_full", F.row_number().over(window_spec) >= self.window)
        df = df.sortWithinPartitions(*self._partitioning(), *self.order)
        schema = df.drop("_full", name).schema.add(name, ArrayType(DoubleType()))
        add_means = partial(
            _rolling_means,
            name=name,
            column=column,
            window=self.window,
            only_full=only_full,
        )
        return _drop_overlap_rows(df.mapInArrow(add_means, schema))

    def with_position(self, df: DataFrame, name: str, start: int = 0) -> DataFrame:
        """Add a consecutive row number within each group, starting at ``start``."""
        partitioned_df, window_spec = self._arrange(df)
        position = F.row_number().over(window_spec).cast("bigint") + (start - 1)
        if self.cuts:
            position += self._rows_in_earlier_slices(df)
        return _drop_overlap_rows(partitioned_df.withColumn(name, position))

    def _typed(self, df: DataFrame) -> "Timeline":
        fields = [df.schema[name] for name in self.by + self.order]
        return replace(self, key_type=StructType(fields))

    def _cut(self, df: DataFrame) -> "Timeline":
        """Place a slice boundary at every ``stride``-th sampled key of each group.

        Sampled keys come from actual rows, so the sampled key ``window - 1`` positions before a
        boundary is at least that many rows before it, and still in the adjacent slice.
        """
        stride = max(self.window, min(SAMPLES_PER_SLICE, self.slice_rows))
        keys = self.by + self.order
        sample = df.select(*keys).sample(min(1.0, stride / self.slice_rows), seed=0)
        # The sample size is bounded, so each sampled group fits in a single task.
        sample = sample.repartition(*self.by) if self.by else sample.repartition(1)
        key_counts = sample.groupBy(*keys).count()
        window_spec = Window.partitionBy(*self.by).orderBy(*self.order)
        candidates = key_counts.select(
            self._key.alias("at"),
            F.lag(self._key, self.window - 1).over(window_spec).alias("lend_from"),
            ((F.row_number().over(window_spec) - 1) / stride).alias("cut_no"),
            F.expr(f"count >= {stride} AS is_hot"),
            self._group_hash.alias("group_hash"),
        )
        candidates = candidates.withColumn(
            "is_cut", F.expr("cut_no > 0 AND cut_no = floor(cut_no)")
        )
        candidates = candidates.withColumn(
            "text", F.to_json(F.struct("at", "lend_from"), _EXACT_JSON)
        )

        def sort_key(row: Row) -> tuple:
            group = [(value is not None, value) for value in row.at[: len(self.by)]]
            return group, row.cut_no

        rows = sorted(candidates.where("is_cut OR is_hot").collect(), key=sort_key)
        boundaries = tuple(
            _SliceBoundary(r.text, r.group_hash, r.cut_no == 1)
            for r in rows
            if r.is_cut
        )
        return replace(
            self, cuts=boundaries, has_hot_copies=any(row.is_hot for row in rows)
        )

    def _arrange(
        self, df: DataFrame, overlap_slice_fn: Callable[[Column], Column] | None = None
    ) -> tuple[DataFrame, WindowSpec]:
        """Assign slices, add overlap rows and deduplicate. Return the DataFrame and window spec."""
        if self.may_repeat and self.has_hot_copies:
            # Duplicates of a hot key cannot be split across slices, so drop them before shuffling.
            df = deduplicate_by_key(df, self.by + self.order)
        if "_slice" in self._partitioning():
            df = self._with_slices(df, overlap_slice_fn)
        # After an earlier operation, unsplit groups are already co-located and need no shuffle.
        if self.may_repeat or self.cuts:
            repartition = df.repartition if self.by else df.repartitionById
            df = repartition(self.tasks, *self._partitioning())
        window_spec = Window.partitionBy(*self._partitioning()).orderBy(*self.order)
        if self.may_repeat:
            # Duplicates are adjacent in the window's sort order, so lag avoids an extra shuffle.
            order_key = F.struct(*self.order)
            df = df.withColumn(
                "_copy", F.equal_null(order_key, F.lag(order_key).over(window_spec))
            )
            df = df.where("NOT _copy").drop("_copy")
        return df, window_spec

    def _with_slices(
        self, df: DataFrame, overlap_slice_fn: Callable[[Column], Column] | None = None
    ) -> DataFrame:
        """Assign each row a ``_slice``, and replicate overlap rows with ``_lent`` set to 1."""
        slices = F.array(self._slice)
        if overlap_slice_fn:
            slices = F.array_compact(
                bind_once(
                    self._slice,
                    lambda slice_id: F.array(slice_id, overlap_slice_fn(slice_id)),
                )
            )
        return df.select("*", F.posexplode(slices).alias("_lent", "_slice"))

    def _partitioning(self) -> tuple[str, ...]:
        return (*self.by, "_slice") if self.cuts or not self.by else self.by

    @cached_property
    def _key(self) -> Column:
        return F.struct(*self.by, *self.order)

    @cached_property
    def _group_hash(self) -> Column:
        return F.xxhash64(F.struct(*self.by))

    @cached_property
    def _cut_array(self) -> Column:
        schema = StructType().add("at", self.key_type).add("lend_from", self.key_type)
        boundaries_json = ",".join(boundary.keys for boundary in self.cuts)
        return F.from_json(
            F.lit(f"[{boundaries_json}]"), ArrayType(schema), _EXACT_JSON
        )

    @cached_property
    def _slice(self) -> Column:
        """The slice ID: the number of boundaries at or before a row, found by binary search.

        Groups that are not split may skip the search.
        """
        steps = [2**bit for bit in reversed(range(len(self.cuts).bit_length() or 1))]

        def advance(index: Column, step: Column) -> Column:
            is_at_or_after = F.get(self._cut_array["at"], index + step - 1) <= self._key
            return F.when(is_at_or_after, index + step).otherwise(index)

        slice_id = F.aggregate(F.lit(steps), F.lit(0), advance)
        if not self.by:
            return slice_id
        is_split = self._group_hash.isin(
            {boundary.group_hash for boundary in self.cuts}
        )
        return F.when(is_split, slice_id).otherwise(_UNSLICED)

    def _lent_forwards(self, slice_id: Column) -> Column:
        return F.when(
            self._key >= F.get(self._cut_array["lend_from"], slice_id), slice_id + 1
        )

    def _lent_backwards(self, slice_id: Column) -> Column:
        return F.when(
            self._key == F.get(self._cut_array["at"], slice_id - 1), slice_id - 1
        )

    def _rows_in_earlier_slices(self, df: DataFrame) -> Column:
        """Return the number of rows in the preceding slices of each row's group.

        Collects one count per boundary to the driver.
        """

        def is_in_boundary_group(boundary_index: Column | str) -> Column:
            boundary_key = F.get(self._cut_array, boundary_index)["at"]
            is_same_group = F.isnotnull(boundary_key)
            for name in self.by:
                is_same_group &= F.equal_null(boundary_key[name], name)
            return is_same_group

        preceding_df = self._with_slices(df).where(is_in_boundary_group("_slice"))
        sizes = dict(
            preceding_df.groupBy("_slice").agg(F.count_distinct(self._key)).collect()
        )
        offsets = [0]
        for index, boundary in enumerate(self.cuts):
            offsets.append(
                sizes[index] + (0 if boundary.is_first_of_group else offsets[-1])
            )
        offset = F.get(
            F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), "_slice"
        )
        return F.when(is_in_boundary_group(F.expr("_slice - 1")), offset).otherwise(0)


def _drop_overlap_rows(df: DataFrame) -> DataFrame:
    filtered_df = df.where("_lent = 0") if "_lent" in df.columns else df
    return filtered_df.drop("_lent", "_slice")


def _rolling_means(
    batches: Iterator[pa.RecordBatch],
    name: str,
    column: str,
    window: int,
    only_full: bool,
) -> Iterator[pa.RecordBatch]:
    """Compute rolling means over a sorted partition, buffering one batch and its lookback rows."""
    lookback = None
    for batch in batches:
        values = to_matrix(batch[column])
        if lookback is None:
            lookback = np.zeros((window - 1, values.shape[1]))
        padded = np.vstack([lookback, values])
        lookback = padded[len(values) :]
        means = np.lib.stride_tricks.sliding_window_view(padded, window, axis=0).mean(
            axis=2
        )
        means[~batch["_full"].to_numpy(zero_copy_only=False)] = np.nan
        passthrough_columns = [
            col for col in batch.column_names if col not in ("_full", name)
        ]
        output_batch = batch.select(passthrough_columns).append_column(
            name, from_matrix(means)
        )
        yield output_batch.filter(batch["_full"]) if only_full else output_batch

"""Convert and aggregate Arrow batches with NumPy inside Spark tasks. Missing values are NaN."""

import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Value = TypeVar("Value")

# Number of task results merged per tree aggregation node. Two levels cover a million tasks.
FAN_IN = 1024
_PICKLED_PAIRS_SCHEMA = "key binary, value binary"


def to_matrix(arrays: pa.ListArray) -> np.ndarray:
    """Convert equal-length ``array<double>`` values to the rows of a matrix."""
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(arrays), len(values) // max(1, len(arrays)))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to ``array<double>`` values."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def aggregate_batches(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], Iterable[tuple[Hashable, Value]]],
    merge: Callable[[Value, Value], Value],
    merge_on_executors: bool = True,
) -> dict[Hashable, Value]:
    """Aggregate by key with matrix-valued state, which built-in aggregates handle inefficiently.

    ``summarize`` maps a batch to ``(key, value)`` pairs. Keys must have low cardinality, and value
    size must not grow with the row count. Each partition is reduced locally, followed by a
    two-level tree aggregation. Disable ``merge_on_executors`` only for few tasks and tiny values.
    """

    def reduce_by_key(pairs: Iterable[tuple[Hashable, Value]]) -> dict[Hashable, Value]:
        totals = {}
        for key, value in pairs:
            totals[key] = merge(totals[key], value) if key in totals else value
        return totals

    def unpickle(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[Hashable, Value]]:
        for key, value in zip(batch["key"], batch["value"]):
            yield pickle.loads(key.as_buffer()), pickle.loads(value.as_buffer())

    def aggregate_partitions(source_df: DataFrame, to_pairs: Callable) -> DataFrame:
        def reduce_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for key, value in reduce_by_key(
                pair for batch in batches for pair in to_pairs(batch)
            ).items():
                yield pa.record_batch(
                    {"key": [pickle.dumps(key)], "value": [pickle.dumps(value)]}
                )

        return source_df.mapInArrow(reduce_batches, _PICKLED_PAIRS_SCHEMA)

    partials = aggregate_partitions(df, summarize)
    if merge_on_executors:
        partials = partials.withColumn(
            "branch", F.floor(F.spark_partition_id() / FAN_IN)
        )
        partials = aggregate_partitions(partials.repartition("key", "branch"), unpickle)
        partials = aggregate_partitions(partials.repartition("key"), unpickle)
    return reduce_by_key(unpickle(partials.toArrow()))

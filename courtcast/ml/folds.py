"""Expanding-window time-series folds, in which test rows always come after the training rows.

Rows are split by date order into ``n_folds + 1`` blocks of equal size, with the remainder added
to the first. Fold ``i`` tests on block ``i + 1`` and trains on the earlier blocks.
"""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from courtcast.operators.timeline import Timeline
from courtcast.sources.tables import create_small_df

N_FOLDS = 3
# Sentinel block index for rows outside the subset being split.
NO_BLOCK = -1


def block_starts(n_rows: int, n_folds: int = N_FOLDS) -> list[int]:
    """Return the start offset of each fold's test block, or ``[]`` if the blocks would be empty."""
    size = n_rows // (n_folds + 1)
    return [n_rows - (n_folds - fold) * size for fold in range(n_folds)] if size else []


def assign_fold_roles(
    indexed_df: DataFrame, n_rows: int, n_folds: int = N_FOLDS
) -> DataFrame:
    """Emit each row once per fold that uses it, with a train/test ``role`` from ``row_index``."""
    boundaries = [*block_starts(n_rows, n_folds), n_rows]
    boundaries_sql = f"array({', '.join(f'{position}L' for position in boundaries)})"
    return (
        indexed_df.selectExpr(f"explode(sequence(0, {n_folds - 1})) AS fold", "*")
        .where(f"row_index < get({boundaries_sql}, fold + 1)")
        .withColumn(
            "role",
            F.expr(f"if(row_index < get({boundaries_sql}, fold), 'train', 'test')"),
        )
    )


def with_blocks(
    df: DataFrame,
    order_by: Sequence[str],
    subsets: Mapping[str, Column],
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Add one column per subset, ``{name: condition}``, with each row's block within that subset.

    ``order_by`` must start with a date column and uniquely identify a row. Blocks are assigned by
    comparing each row with a few boundary keys, which avoids shuffling the rows. A subset too
    small to split is assigned entirely to block 0.
    """
    start_keys = _find_block_start_keys(df, order_by, subsets, n_folds)
    key = F.struct(*order_by)
    key_type = df.select(*order_by).schema.toNullable()

    def build_block_column(name: str) -> Column:
        starts = [
            F.struct(*[F.lit(start_key[column]) for column in order_by]).cast(key_type)
            for start_key in start_keys
            if start_key["_subset"] == name
        ]
        # Filter an array, as inlined comparisons can make a scan's codegen too large to compile.
        preceding = F.filter(
            F.array(*starts).cast(ArrayType(key_type)), lambda start: key >= start
        )
        return F.when(subsets[name], F.size(preceding)).otherwise(NO_BLOCK)

    return df.withColumns({name: build_block_column(name) for name in subsets})


def _find_block_start_keys(
    df: DataFrame, order_by: Sequence[str], subsets: Mapping[str, Column], n_folds: int
) -> list[Row]:
    """Find each test block's first key, using daily counts to rank only rows on boundary dates."""
    date_col, *tiebreak_cols = order_by
    count_exprs = [
        F.count_if(condition).alias(name) for name, condition in subsets.items()
    ]
    daily_counts = sorted(df.groupBy(date_col).agg(*count_exprs).collect())
    boundaries = []
    for name in subsets:
        offsets = list(accumulate((row[name] for row in daily_counts), initial=0))
        for start in block_starts(offsets[-1], n_folds):
            index = bisect_right(offsets, start) - 1
            boundaries.append(
                (name, daily_counts[index][date_col], start - offsets[index])
            )

    dates = {date for _, date, _ in boundaries}
    names = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in subsets.items()])
    )
    keys_df = df.where(F.col(date_col).isin(dates)).select(
        F.explode(names).alias("_subset"), *order_by
    )
    n_keys = sum(sum(row[1:]) for row in daily_counts if row[date_col] in dates)
    timeline = Timeline.plan(
        keys_df, ["_subset", date_col], tiebreak_cols, n_rows=n_keys
    ).without_copies()
    starts_df = create_small_df(
        df.sparkSession,
        boundaries,
        f"_subset string, {date_col} date, _position bigint",
    )
    return (
        timeline.with_position(keys_df, "_position")
        .join(starts_df, starts_df.columns, "semi")
        .collect()
    )

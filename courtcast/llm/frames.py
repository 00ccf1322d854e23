"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from courtcast.operators.joins import join_lookup
from courtcast.sources.folders import materialize

# At roughly 60 bytes per row, a table of this size fits comfortably in executor memory.
MAX_BROADCAST_ROWS = 1_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized, non-null ``text``."""
    return docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small parameter table that is embedded in the query plan as a literal."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table in the shared folder and clean up its shuffle files.

    The shuffle files are no longer needed, but Spark would keep them until garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows.

    Broadcasting avoids shuffling the wide side of a join. Larger tables are returned unchanged.
    This triggers a count, and expects ``df`` to be materialized and to have narrow rows.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def with_prefix_sum(
    df: DataFrame,
    name: str,
    amount: Column,
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with the exclusive prefix sum of ``amount`` within each group.

    A plain window would send a whole group to one task. Instead, rows are range-partitioned and
    each partition is summed independently. Groups that span several partitions are then offset by
    their totals from the preceding partitions. ``order_by`` should be unique within a group, and
    ``df`` should have narrow rows.
    """
    partitioned = df.repartitionByRange(*by, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = settle(partitioned)
    keys = [*by, "_range"]

    def sum_preceding(
        value: Column, group_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*group_cols).orderBy(*sort_cols)
        return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    totals = partitioned.groupBy(*keys).agg(F.sum(amount).alias("_total"))
    offsets = totals.select(
        *keys, sum_preceding(F.col("_total"), by, ["_range"]).alias("_carried")
    )
    # Only a partition's first group can start earlier, so there is at most one row per partition.
    offsets = F.broadcast(offsets.dropna(subset="_carried"))
    summed = join_lookup(
        partitioned.withColumn(name, sum_preceding(amount, keys, order_by)),
        offsets,
        keys,
    )
    total = F.zeroifnull(name) + F.zeroifnull("_carried")
    return summed.withColumn(name, total).drop("_range", "_carried")

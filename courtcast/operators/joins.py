"""Joins and lookups that handle heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.sources.folders import materialize

# A key is skewed if its row count exceeds both SKEWED_KEY_ROWS and total rows / MAX_SKEWED_KEYS.
SKEWED_KEY_ROWS = 10_000
MAX_SKEWED_KEYS = 1_000
MAX_SALT_BUCKETS = 10_000


def deduplicate_by_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep one row per key, like ``dropDuplicates``.

    This is about twice as fast on wide rows because it does not rebuild them. Each task
    deduplicates locally before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy(*key_columns)
    )
    return df.withColumn("_copy_no", row_number).where("_copy_no = 1").drop("_copy_no")


def exclude_existing_keys(
    df: DataFrame, existing: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``existing``, which may be much larger.

    Spark cannot broadcast the left side of an anti-join and would shuffle every existing key. To
    avoid that, materialize ``df`` so its size is known, then find the matches with a semi-join.
    """
    df = materialize(df)
    matched_keys = existing.select(*key_columns).join(
        df.select(*key_columns), list(key_columns), "left_semi"
    )
    return df.join(matched_keys, list(key_columns), "left_anti").select(*df.columns)


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``df`` to a lookup table with one row per key, typically an aggregate.

    Adaptive query execution (AQE) splits a skewed key only if both sides come directly from a
    shuffle, which an aggregate already partitioned by the key does not. Wrapping the join key in
    a struct forces that shuffle, which is cheap because the lookup is the small side.
    """
    join_key = F.struct(*on)
    keyed_lookup = lookup.withColumn("_key", join_key).drop(*on)
    return df.join(keyed_lookup, join_key == F.col("_key"), how).drop("_key")


def join_lookup_salted(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    counted: DataFrame,
    spread_by: str,
) -> DataFrame:
    """Run a salted :func:`join_lookup`, for joining narrow rows to wide lookup values.

    AQE considers only the join's input size in bytes, so it would not split a skewed key here.
    Skewed keys are instead detected in ``counted``, a cheap table with the same keys as ``df``.
    Their rows are salted by ``spread_by``, and their lookup rows are replicated per salt bucket.
    """
    key_hash = F.xxhash64(*on)
    skew_threshold = max(SKEWED_KEY_ROWS, counted.count() // MAX_SKEWED_KEYS)
    skewed_keys = (
        counted.groupBy(key_hash)
        .count()
        .where(F.col("count") > skew_threshold)
        .collect()
    )
    if not skewed_keys:
        return join_lookup(df, lookup, on)
    map_entries = ", ".join(
        f"{key}L, {min(n // SKEWED_KEY_ROWS + 1, MAX_SALT_BUCKETS)}"
        for key, n in skewed_keys
    )
    n_buckets = F.coalesce(
        F.try_element_at(F.expr(f"map({map_entries})"), key_hash), F.lit(1)
    )
    df = df.withColumn("_part", F.pmod(F.hash(spread_by), n_buckets))
    lookup = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    return join_lookup(df, lookup, [*on, "_part"]).drop("_part")


def lookup_as_of(
    lookup_keys: DataFrame,
    facts: DataFrame,
    by: str,
    date_column: str,
    tiebreaker: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Find the latest fact dated strictly before each ``(by, date_column)`` in ``lookup_keys``.

    Returns ``by``, ``date_column`` and ``latest``, a struct of ``value_columns``. Unmatched keys
    are omitted. Both sides are first aggregated to one row per key and day, so window partitions
    are bounded by the number of dates regardless of key skew.
    """
    fact_rows = facts.select(
        by, date_column, tiebreaker, F.struct(*value_columns).alias("fact")
    )
    lookup_rows = lookup_keys.select(
        by, date_column, F.lit(True).alias("is_asked")
    ).dropna()
    daily = (
        fact_rows.unionByName(lookup_rows, allowMissingColumns=True)
        .groupBy(by, date_column)
        .agg(
            F.max_by("fact", tiebreaker).alias("fact"),
            F.bool_or("is_asked").alias("is_asked"),
        )
    )
    prior_days_window = (
        Window.partitionBy(by)
        .orderBy(date_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily = daily.withColumn(
        "latest", F.last("fact", ignorenulls=True).over(prior_days_window)
    )
    return daily.where("is_asked AND latest IS NOT NULL").select(
        by, date_column, "latest"
    )

"""Data profiling and quality checks for the game archive, to review before training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.functions.arrays import pack_numbers, string_array_literal
from courtcast.operators.joins import deduplicate_by_key
from courtcast.schema import ROW_KEY, measure_columns, quoted

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# KLL sketch size that gives a maximum rank error of about 0.25%.
SKETCH_SIZE = 1024
# Batching measures keeps the group count low enough to avoid sort-based aggregation, but high
# enough to merge the sketches in parallel.
MEASURES_PER_BATCH = 12


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the non-null values of each categorical column and rank them by frequency."""
    as_strings = df.select(*[F.col(name).cast("string") for name in columns])
    values = as_strings.unpivot([], list(columns), "column_name", "label").dropna()
    counts = values.groupBy("column_name", "label").agg(F.count("*").alias("n_rows"))
    frequency_window = Window.partitionBy("column_name").orderBy(
        F.desc("n_rows"), "label"
    )
    return counts.withColumn("place", F.row_number().over(frequency_window))


def missing_counts(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Count nulls and NaNs in each column that has any. Duplicates by ``key_columns`` count once.

    Only each row's key and the indices of its missing columns are shuffled.
    """

    def build_missing_index_sql(name: str, dtype: str) -> str:
        value = (
            f"nanvl({quoted(name)}, NULL)"
            if dtype in ("float", "double")
            else quoted(name)
        )
        return f"if({value} IS NULL, {df.columns.index(name)}, NULL)"

    missing_indices_sql = ", ".join(
        build_missing_index_sql(name, dtype) for name, dtype in df.dtypes
    )
    # Every row also gets the sentinel index -1, whose count is the total row count.
    patterns = df.selectExpr(
        *key_columns, f"array_compact(array(-1, {missing_indices_sql})) AS gaps"
    ).distinct()
    counts = patterns.select(F.explode("gaps").alias("place")).groupBy("place").count()
    totals = counts.selectExpr(
        "max(count) AS n_rows", "collect_list((place, count)) AS counts"
    )
    return (
        totals.select("n_rows", F.inline("counts"))
        .where("place >= 0")
        .select(
            F.get(string_array_literal(df.columns), "place").alias("column_name"),
            F.expr("count AS n_missing"),
            F.expr("count / n_rows AS share_missing"),
        )
    )


def win_counts(games: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count rows and wins per group in deduplicated input. Counts are additive across batches."""
    return games.groupBy(*by).agg(
        F.count("*").alias("n_rows"), F.count_if("won").alias("wins")
    )


def with_win_rate(counts: DataFrame) -> DataFrame:
    """Add ``win_rate`` to the output of :func:`win_counts`."""
    return counts.withColumn("win_rate", F.expr("wins / n_rows"))


def home_win_rates(games: DataFrame) -> DataFrame:
    """Return the row count, wins and win rate for home and away teams."""
    results = games.select(*ROW_KEY, "home", "won").distinct()
    return with_win_rate(win_counts(results, ["home"]))


def measure_quantiles(games: DataFrame, by: str) -> DataFrame:
    """Compute each measure's exact count and range and its approximate quantiles, per group."""
    measures = measure_columns(games)
    deduplicated = deduplicate_by_key(
        games.select(*ROW_KEY, by, pack_numbers(measures).alias("x")), ROW_KEY
    )
    batch_starts = list(range(0, len(measures), MEASURES_PER_BATCH))
    batch_columns = [f"x{i}" for i in range(MEASURES_PER_BATCH)]
    profiles_sql = ", ".join(
        f"struct(count({x}) AS n_values, min({x}) AS min_value, max({x}) AS max_value, "
        f"kll_sketch_agg_double({x}, {SKETCH_SIZE}) AS sketch)"
        for x in batch_columns
    )
    return (
        deduplicated.withColumn("start", F.explode(F.lit(batch_starts)))
        .selectExpr(
            by,
            "start",
            *[f"get(x, start + {i}) AS {x}" for i, x in enumerate(batch_columns)],
        )
        .groupBy(by, "start")
        .agg(F.expr(f"array({profiles_sql}) AS profiles"))
        .selectExpr(by, "start", "posexplode(profiles) AS (offset, profile)")
        .withColumn(
            "measure", F.get(string_array_literal(measures), F.expr("start + offset"))
        )
        .where("profile.n_values > 0")
        .selectExpr(
            by,
            "measure",
            "profile.n_values",
            "profile.min_value",
            *[
                f"kll_sketch_get_quantile_double(profile.sketch, {probability}D) AS {name}"
                for name, probability in QUANTILES.items()
            ],
            "profile.max_value",
        )
    )


def find_game_violations(games: DataFrame) -> DataFrame:
    """Return one row per game and failed data quality check.

    The two sides are compared using a 64-bit hash of the game data in each side's row, so only
    a few bytes per row are shuffled instead of every stat.
    """
    mirrored_columns = [
        name for name in games.columns if f"{name}_opp" in games.columns
    ]
    numeric_columns = set(measure_columns(games))

    def hash_side(suffix: str) -> Column:
        numbers = pack_numbers(
            [name + suffix for name in mirrored_columns if name in numeric_columns]
        )
        # Replace nulls with NaN: hashing skips nulls, so their position would not affect the hash.
        numbers = F.transform(numbers, lambda x: F.coalesce(x, F.lit(float("nan"))))
        return F.xxhash64(
            numbers,
            *[
                name + suffix
                for name in mirrored_columns
                if name not in numeric_columns
            ],
        )

    sides = games.withColumns({"_own": hash_side(""), "_other": hash_side("_opp")})
    game_hash_sql = "xxhash64(if(home = 0, array(_own, _other), array(_other, _own)), season, game_date)"
    hashed = sides.selectExpr(
        *ROW_KEY, "home", "total", "total_opp", "won", f"{game_hash_sql} AS story"
    )
    hashed = hashed.groupBy(*hashed.columns).agg(F.count("*").alias("copies"))
    has_two_sides = "count(*) = 2 AND min(home) = 0 AND max(home) = 1"
    checks = {
        "repeated": "max(copies) > 1",
        "not_two_sides": f"NOT ({has_two_sides})",
        "sides_disagree": f"{has_two_sides} AND min(story) != max(story)",
        "no_total": "bool_or(total IS NULL OR total_opp IS NULL)",
        "tie": "bool_or(total = total_opp)",
        "wrong_won": "bool_or(won != coalesce(total > total_opp, false))",
    }
    check_results = hashed.groupBy("game_id").agg(
        *[F.expr(f"{sql} AS {name}") for name, sql in checks.items()]
    )
    unpivoted = check_results.unpivot("game_id", list(checks), "problem", "is_found")
    return unpivoted.where("is_found").drop("is_found")

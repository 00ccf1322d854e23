"""Jobs that order, label, profile and scale the team-game table."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.functions.arrays import pack_numbers
from courtcast.operators import profile, scaling
from courtcast.operators.form import with_row_index, with_target
from courtcast.operators.joins import deduplicate_by_key
from courtcast.operators.reshape import arrays_to_columns, columns_to_arrays
from courtcast.operators.timeline import Timeline
from courtcast.schema import CHRONOLOGICAL_ORDER, ROW_KEY, TABLE_ORDER, measure_columns
from courtcast.session import run_concurrently
from courtcast.sources.folders import resolve_output_folder
from courtcast.sources.store import Table
from courtcast.sources.tables import read_team_games, create_small_df


def order_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row a consecutive index in date order."""
    return with_row_index(
        read_team_games(spark, data_dir).select(*ROW_KEY, "game_date", "home")
    )


def next_result_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each row with its team's next result: 1 for a win, 0 for a loss, 2 for no next game."""
    games = read_team_games(spark, data_dir).select(
        *ROW_KEY, "season", "game_date", "won"
    )
    return with_target(games).drop("target_game")


def team_history(spark: SparkSession, data_dir: str, team: str = "GUEST") -> DataFrame:
    """Return one team's full labelled history, numbered in chronological order."""
    games = read_team_games(spark, data_dir)
    output_columns = (
        "game_id season game_date team_opp home total total_opp won".split()
    )
    history = games.where(games.team == team).select(*output_columns)
    timeline = Timeline.plan(history, [], CHRONOLOGICAL_ORDER)
    numbered_df = timeline.with_position(history, "game_no", start=1)
    return with_target(numbered_df, timeline).select(
        "game_no", *output_columns, "target"
    )


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each result and each next-game label occurs."""
    return profile.value_counts(next_result_labels(spark, data_dir), ["won", "target"])


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column, omitting columns that have none."""
    return profile.missing_counts(read_team_games(spark, data_dir), ROW_KEY)


def feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each column as a feature, dropped for missing values, or excluded."""
    games = read_team_games(spark, data_dir)
    ranges = scaling.compute_measure_ranges(games)

    def classify_column(name: str) -> tuple[str, float | None, float | None]:
        if name not in ranges:
            return "excluded", None, None
        min_value, max_value, is_complete = ranges[name]
        return (
            ("feature", min_value, max_value)
            if is_complete
            else ("dropped", None, None)
        )

    return create_small_df(
        spark,
        [(name, i, *classify_column(name)) for i, name in enumerate(games.columns)],
        "column_name string, column_idx int, role string, min_value double, max_value double",
    )


def home_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the home and away win rates, the baseline that a model has to beat."""
    return profile.home_win_rates(read_team_games(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every measure per season, to detect drift and outliers that distort scaling."""
    return profile.measure_quantiles(read_team_games(spark, data_dir), "season")


def validate_team_games(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write data quality violations: duplicate, unpaired, inconsistent and undecided games."""
    violations = profile.find_game_violations(read_team_games(spark, data_dir))
    return Table(spark, f"{resolve_output_folder(spark, out_dir)}/findings").replace(
        violations
    )


def minmax_scale(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Min-max scale every measure to [0, 1], and write the bounds for scaling new rows."""
    games = read_team_games(spark, data_dir)
    measures = measure_columns(games)
    bounds = scaling.compute_observed_bounds(games)
    table = Table(spark, f"{resolve_output_folder(spark, out_dir)}/measure_bounds")
    table.replace(scaling.bounds_to_df(spark, bounds))
    df = games.select(*ROW_KEY, pack_numbers(measures).alias("scaled"))
    df = deduplicate_by_key(df, ROW_KEY)
    return df.withColumn(
        "scaled", scaling.scale_to_unit_range("scaled", measures, bounds)
    )


def prepare_training_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the indexed, labelled, pruned and scaled training table, and its scaling bounds."""
    folder = resolve_output_folder(spark, out_dir)
    games = read_team_games(spark, data_dir)
    keys_df = games.select(*TABLE_ORDER, "won")
    bounds, labels, row_indices = run_concurrently(
        spark,
        lambda: scaling.compute_feature_bounds(games),
        lambda: with_target(keys_df).select(*ROW_KEY, "target"),
        lambda: with_row_index(keys_df).select(*ROW_KEY, "row_index"),
    )
    features = list(bounds)
    passthrough_columns = ["team_opp", "season", "game_date", "won"]
    # Deduplication and both joins use the same key, so the wide rows are shuffled only once.
    df = games.select(
        *ROW_KEY, *passthrough_columns, pack_numbers(features).alias("values")
    )
    df = deduplicate_by_key(df, ROW_KEY)
    df = df.join(row_indices, list(ROW_KEY), "left").join(labels, list(ROW_KEY), "left")
    df = df.withColumn(
        "scaled", scaling.scale_to_unit_range("values", features, bounds)
    ).drop("values")
    training_df = arrays_to_columns(df, {"scaled": features})
    bounds_df = scaling.bounds_to_df(spark, bounds)
    written_df, _ = run_concurrently(
        spark,
        lambda: Table(spark, f"{folder}/training").replace(training_df),
        lambda: Table(spark, f"{folder}/training_bounds").replace(bounds_df),
    )
    return columns_to_arrays(written_df, {"scaled": measure_columns(games)})

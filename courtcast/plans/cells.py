"""Jobs that process previously extracted box score cells without reparsing the pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.functions.arrays import string_array_literal
from courtcast.functions.text import stat_name
from courtcast.operators import stat_cells
from courtcast.operators.reshape import (
    arrays_to_columns,
    columns_to_arrays,
    explode_sides,
    stat_layout,
)
from courtcast.operators.stat_cells import CELL_KEY, TABLE_KEY
from courtcast.schema import ROW_KEY, STATS
from courtcast.session import run_concurrently
from courtcast.sources.folders import materialize, resolve_output_folder
from courtcast.sources.store import Table
from courtcast.sources.tables import read_table


def coerce_stat_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw cells as numbers and normalize stat names. Non-numeric values become null."""
    cells = read_table(spark, data_dir, "stat_cells").select(
        *CELL_KEY, "player", "cell"
    )
    return stat_cells.with_parsed_stats(cells.distinct()).drop("cell")


def team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each team's totals from the last row of its stat tables."""
    summary_df = stat_cells.summarize_stat_columns(
        read_table(spark, data_dir, "stat_cells")
    )
    totals = summary_df.where("has_total")
    name_col = stat_name("stat").alias("stat_name")
    return totals.select(
        *TABLE_KEY, "stat", name_col, F.col("total").alias("total_value")
    )


def player_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum of each stat across players, per game and team."""
    summary_df = stat_cells.summarize_stat_columns(
        read_table(spark, data_dir, "stat_cells")
    )
    name_col = F.concat(stat_name("stat"), F.lit("_max")).alias("stat_name")
    return summary_df.select(
        *TABLE_KEY, "stat", name_col, F.col("best").alias("max_value")
    )


def conform_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform each team's totals and maxima to the first game's stat list, in long format."""
    cells = read_table(spark, data_dir, "stat_cells")
    stats = stat_cells.infer_stat_names(cells)
    stat_names = string_array_literal([*stats, *(f"{stat}_max" for stat in stats)])
    team_stats = stat_cells.summarize_team_stats(cells, stats).withColumns(
        {"stat_name": stat_names, "stat_value": F.concat("stats", "stats_max")}
    )
    return team_stats.select(
        *ROW_KEY, F.inline(F.arrays_zip("stat_name", "stat_value"))
    )


def team_summary_wide(
    spark: SparkSession, data_dir: str, stats: Sequence[str] = STATS
) -> DataFrame:
    """Pivot totals and player maxima from both stat tables into one wide row per game and team."""
    team_stats = stat_cells.summarize_team_stats(
        read_table(spark, data_dir, "stat_cells"), stats
    )
    return arrays_to_columns(team_stats.drop("has_both_tables"), stat_layout(stats))


def mirror_line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per game and team with both scores, the venue, result, season and date."""
    games = stat_cells.line_score_sides(
        read_table(spark, data_dir, "score_lines")
    ).dropna()
    metadata = stat_cells.parse_sheet_metadata(
        read_table(spark, data_dir, "game_sheets")
    )
    return explode_sides(games.join(metadata, "game_id", "left"), "game_id").select(
        *"game_id home team total team_opp total_opp home_opp won season game_date".split()
    )


def assemble_team_games(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stats: Sequence[str] = STATS,
) -> DataFrame:
    """Rebuild and write the team-game table from cells, line scores and game sheets.

    Incomplete games are written to a rejects table with the rejection reason.
    """
    folder = resolve_output_folder(spark, out_dir)
    layout = stat_layout(stats)
    cells, line_scores, sheets = (
        read_table(spark, data_dir, name)
        for name in ("stat_cells", "score_lines", "game_sheets")
    )
    games = materialize(stat_cells.assemble_games(cells, line_scores, sheets, stats))
    valid_df = arrays_to_columns(
        explode_sides(games.where("reason IS NULL"), "game_id"), layout
    )
    rejected_df = games.where("reason IS NOT NULL").select("game_id", "reason")
    written_df, _ = run_concurrently(
        spark,
        lambda: Table(spark, f"{folder}/assembled_games").replace(valid_df),
        lambda: Table(spark, f"{folder}/rejected_games").replace(rejected_df),
    )
    return columns_to_arrays(written_df, layout)


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported team point totals that differ from the sum over players or the line score."""
    cells = read_table(spark, data_dir, "stat_cells")
    return stat_cells.find_point_discrepancies(
        cells, read_table(spark, data_dir, "score_lines")
    )


def stat_schema_drift(
    spark: SparkSession, data_dir: str, stats: Sequence[str] = STATS
) -> DataFrame:
    """Report schema drift: the stat columns present per season and whether each is in ``stats``."""
    cells = read_table(spark, data_dir, "stat_cells")
    presence = stat_cells.count_stat_presence(
        cells, read_table(spark, data_dir, "game_sheets")
    )
    return presence.withColumn("is_listed", F.col("stat_name").isin(*stats))

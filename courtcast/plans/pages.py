"""Box score parsing jobs: the end-to-end parse and its individual steps."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.functions.html_tables import (
    count_decoration_rows,
    without_decoration_rows,
)
from courtcast.functions.urls import file_date, is_box_score_file
from courtcast.operators import box_scores
from courtcast.operators.reshape import (
    arrays_to_columns,
    columns_to_arrays,
    stat_layout,
)
from courtcast.schema import STATS
from courtcast.session import run_concurrently
from courtcast.sources.folders import materialize, resolve_output_folder
from courtcast.sources.games_csv import export_games
from courtcast.sources.store import Table
from courtcast.sources.tables import read_pages


class ParsedGames(NamedTuple):
    """The stat names and output tables of a parse run."""

    stats: list[str]
    games: DataFrame
    csv: DataFrame
    rejects: DataFrame


def parse_games(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stats: Sequence[str] | None = STATS,
) -> DataFrame:
    """Parse the stored box scores into the team-game table, with one row per team per game."""
    parsed = parse_pages(
        _read_box_pages(spark, data_dir), resolve_output_folder(spark, out_dir), stats
    )
    return columns_to_arrays(parsed.games, stat_layout(parsed.stats))


def parse_pages(
    pages: DataFrame, folder: str, stats: Sequence[str] | None = STATS
) -> ParsedGames:
    """Parse pages and overwrite ``team_games``, ``games_csv`` and ``rejects`` under ``folder``.

    Invalid pages are quarantined in ``rejects`` and never fail the run. If ``stats`` is None, the
    stat list is inferred from the first valid page.
    """
    spark = pages.sparkSession
    parsed = materialize(box_scores.read_box_scores(pages, stats))
    stats = box_scores.stat_list(parsed, stats)
    rows = arrays_to_columns(
        box_scores.team_game_rows(parsed, stats), stat_layout(stats)
    )
    games, rejects = run_concurrently(
        spark,
        lambda: Table(spark, f"{folder}/team_games").replace(rows),
        lambda: Table(spark, f"{folder}/rejects").replace(
            box_scores.rejected_pages(parsed)
        ),
    )
    csv = export_games(games, f"{folder}/games_csv", game="file_name")
    return ParsedGames(stats, games, csv, rejects)


def page_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the pages that cannot be parsed, with their content and rejection reason."""
    rejects = box_scores.rejected_pages(
        box_scores.validate_pages(_read_box_pages(spark, data_dir))
    )
    return (
        Table(spark, f"{resolve_output_folder(spark, out_dir)}/rejects")
        .replace(rejects)
        .drop("html")
    )


def strip_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the extra header rows from box score tables so they can be parsed as plain grids."""
    return _read_box_pages(spark, data_dir).select(
        "file_name",
        count_decoration_rows("html").alias("rows_removed"),
        without_decoration_rows("html").alias("html"),
    )


def extract_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cells and their headers from every HTML table that has an id."""
    return box_scores.table_cells(_read_box_pages(spark, data_dir))


def page_line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's teams and final scores, regardless of the number of periods."""
    return box_scores.line_scores(_read_box_pages(spark, data_dir))


def page_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract both teams' basic and advanced player stats, with one numeric value per row."""
    return box_scores.player_stats(_read_box_pages(spark, data_dir))


def page_season_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each page's season from its navigation links and its game date from its file name."""
    return _read_box_pages(spark, data_dir).select(
        "file_name",
        box_scores.page_season("html").alias("season"),
        file_date("file_name").alias("game_date"),
    )


def infer_stat_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the ordered stat list from the first page, and count the pages that have each stat."""
    # There are few distinct stat lists, so everything downstream of this aggregation is small.
    stat_lists = box_scores.stat_lists(_read_box_pages(spark, data_dir)).groupBy(
        "names"
    )
    stat_lists = stat_lists.agg(
        F.min("file_name").alias("source_file"), F.count("*").alias("n_pages")
    )
    names_with_max_expr = "array_union(names, transform(names, name -> name || '_max'))"
    stat_lists = materialize(
        stat_lists.withColumn("names", F.expr(names_with_max_expr))
    )
    first_page = stat_lists.agg(
        F.min_by("names", "source_file").alias("names"),
        F.min("source_file").alias("source_file"),
    )
    inferred_stats = first_page.selectExpr(
        "posexplode(names) AS (stat_idx, stat_name)", "source_file"
    )
    stat_usage = stat_lists.selectExpr(
        "explode(names) AS stat_name", "n_pages"
    ).groupBy("stat_name")
    stat_usage = stat_usage.agg(F.sum("n_pages").alias("pages_with"))
    pages_without = stat_lists.agg(F.sum("n_pages")).scalar() - F.col("pages_with")
    return inferred_stats.join(stat_usage, "stat_name").select(
        *inferred_stats.columns, "pages_with", pages_without.alias("pages_without")
    )


def _read_box_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pages(spark, data_dir, "box_pages").where(
        is_box_score_file("file_name")
    )

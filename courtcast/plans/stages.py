"""End-to-end pipeline: crawl pages, parse them and backtest both models."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.functions.urls import is_box_score_file
from courtcast.ml.examples import InsufficientHistoryError
from courtcast.ml.studies import (
    Folded,
    fold_last_games,
    fold_matchups,
    select_and_backtest,
)
from courtcast.operators.links import BOX_SCORE_FOLDER, SCHEDULE_FOLDER, Site
from courtcast.plans.crawl import collect_pages, page_store
from courtcast.plans.pages import parse_pages
from courtcast.session import run_concurrently
from courtcast.sources.folders import materialize, resolve_output_folder
from courtcast.sources.tables import read_pages, create_small_df

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "schedules_added bigint, scores_added bigint, pages_read bigint, pages_rejected bigint, "
    "game_rows bigint, last_game_rows bigint, matchup_rows bigint, last_game_accuracy double, "
    "matchup_accuracy double"
)


def run_all_stages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, site: Site = Site()
) -> DataFrame:
    """Crawl pages, parse them into the games CSV, and backtest both models on it.

    Stages communicate only through their written outputs, and a failure stops downstream stages.
    Rerunning with the same ``out_dir`` resumes without duplicating pages. Returns a one-row summary.
    """
    folder = resolve_output_folder(spark, out_dir)
    added_by_folder = dict(
        collect_pages(spark, data_dir, folder, site).groupBy("folder").count().collect()
    )

    new_pages = (
        page_store(spark, folder).read().where(F.col("folder") == BOX_SCORE_FOLDER)
    )
    pages = read_pages(spark, data_dir, "box_pages").select("file_name", "html")
    pages = pages.unionByName(new_pages.select(*pages.columns))
    parsed = parse_pages(pages.where(is_box_score_file("file_name")), folder)

    games = materialize(
        parsed.csv.drop("row_index").withColumnRenamed("file_name", "game_id")
    )
    n_game_rows, n_rejected, last_game_metrics, matchup_metrics = run_concurrently(
        spark,
        games.count,
        parsed.rejects.count,
        partial(_run_backtest, fold_last_games, games, f"{folder}/last_game_model"),
        partial(_run_backtest, fold_matchups, games, f"{folder}/matchup_model"),
    )
    scored_counts, accuracies = zip(last_game_metrics, matchup_metrics)
    added_counts = added_by_folder.get(SCHEDULE_FOLDER, 0), added_by_folder.get(
        BOX_SCORE_FOLDER, 0
    )
    row = (
        *added_counts,
        n_game_rows // 2 + n_rejected,
        n_rejected,
        n_game_rows,
        *scored_counts,
        *accuracies,
    )
    return create_small_df(spark, [row], _REPORT_SCHEMA)


def _run_backtest(
    fold: Callable[[DataFrame], Folded], games: DataFrame, folder: str
) -> tuple[int, float | None]:
    """Backtest a model and return its scored row count and accuracy.

    Returns ``(0, None)`` if there are too few games, which can happen early in a crawl.
    """
    try:
        _, overall_metrics = select_and_backtest(fold(games)).publish(folder)
    except InsufficientHistoryError as exc:
        logger.warning("nothing written to %s: %s", folder, exc)
        return 0, None
    return overall_metrics.n_rows, overall_metrics.accuracy

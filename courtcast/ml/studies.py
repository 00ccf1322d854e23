"""End-to-end modelling studies: feature engineering, feature selection and backtesting."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from courtcast.ml.backtest import (
    accuracy,
    backtest,
    require_test_seasons,
    select_test_seasons,
)
from courtcast.ml.examples import Examples, InsufficientHistoryError, Summary
from courtcast.ml.features import MATCHUP_ORDER, last_game_examples, matchup_examples
from courtcast.ml.folds import NO_BLOCK, with_blocks
from courtcast.ml.ridge import DEFAULT_ALPHA, predict_by_sign, fit_ridge, predict_by
from courtcast.ml.selection import N_FEATURES, Selection, select_forward
from courtcast.ml.validation import Folds
from courtcast.operators.scaling import Bounds
from courtcast.schema import TABLE_ORDER, validate_team_games_schema
from courtcast.session import run_concurrently
from courtcast.sources.store import Table
from courtcast.sources.tables import create_small_df

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Folded:
    """Examples with their time block in ``block``, summarized by block and season."""

    examples: Examples
    summary: Summary
    folds: Folds

    @classmethod
    def of(
        cls, examples: Examples, order_by: tuple[str, ...], bounds: Bounds | None = None
    ) -> "Folded":
        """Split the examples into folds. Without ``bounds``, prune and scale using all rows."""
        examples = examples.materialized()
        examples = examples.with_rows(
            with_blocks(examples.rows, order_by, {"block": F.lit(True)})
        )
        summary = examples.summarize("block", "season")
        return cls(examples, summary, Folds(summary, "block", bounds or summary.bounds))

    def require_tested_rows(self) -> "Folded":
        """Return self, or raise if the folds have no test rows."""
        if not self.folds.tested_rows:
            raise InsufficientHistoryError("there are too few rows to cross-validate")
        return self

    def select(
        self, n_features: int = N_FEATURES, alpha: float = DEFAULT_ALPHA
    ) -> Selection:
        """Run forward feature selection."""
        selection = Selection(self.folds)
        select_forward(self.examples, [selection], n_features, alpha)
        return selection


@dataclass(frozen=True)
class Study:
    """A backtest's ``predictions`` and a report of its candidate and selected ``features``."""

    predictions: DataFrame
    features: DataFrame

    def publish(self, folder: str) -> tuple[DataFrame, Row]:
        """Write predictions, features and overall accuracy; return the predictions and accuracy."""
        spark = self.predictions.sparkSession
        predictions, _ = run_concurrently(
            spark,
            lambda: Table(spark, f"{folder}/predictions").replace(self.predictions),
            lambda: Table(spark, f"{folder}/features").replace(self.features),
        )
        [metrics] = (
            Table(spark, f"{folder}/accuracy").replace(accuracy(predictions)).collect()
        )
        logger.info(
            "accuracy %s over %d rows, see %s", metrics.accuracy, metrics.n_rows, folder
        )
        return predictions, metrics


def fold_last_games(games: DataFrame, measures: list[str] | None = None) -> Folded:
    """Build the last-game examples and split them into cross-validation folds."""
    return Folded.of(
        last_game_examples(validate_team_games_schema(games), measures), TABLE_ORDER
    )


def fold_exported_games(
    exported_df: DataFrame, measures: Mapping[str, Column]
) -> Folded:
    """Like :func:`fold_last_games`, but use the opponent as the id for rows without a game id."""
    measure_cols = {
        f"measure_{i}": column for i, column in enumerate(measures.values())
    }
    games = exported_df.withColumns({"game_id": F.col("team_opp"), **measure_cols})
    examples = Examples(
        last_game_examples(games, list(measure_cols)).rows, tuple(measures)
    )
    return Folded.of(examples, ("game_date", "home", "team", "game_id"))


def fold_matchups(games: DataFrame) -> Folded:
    """Build the matchup examples, pruned and scaled over all games, and split them into folds."""
    examples, bounds = matchup_examples(validate_team_games_schema(games))
    return Folded.of(examples, MATCHUP_ORDER, bounds)


def select_and_backtest(dataset: Folded, n_features: int = N_FEATURES) -> Study:
    """Select features on all rows, then backtest them on each season from the third onwards.

    Test seasons leak into pruning, scaling and selection, so the accuracy is somewhat optimistic.
    """
    require_test_seasons(dataset.summary)
    selection = dataset.require_tested_rows().select(n_features)
    predictions = backtest(dataset.examples, dataset.summary, selection.chosen())
    return Study(predictions, feature_report(dataset.examples, {None: selection}))


def leak_free_matchup_study(games: DataFrame, n_features: int = N_FEATURES) -> Study:
    """Backtest the matchup model using only data available before each test season.

    Features are pruned, scaled and selected per training period. The periods share one summary
    and their selection passes, so this takes no more scans than a single selection.
    """
    examples, _ = matchup_examples(validate_team_games_schema(games), leak_free=True)
    examples = examples.materialized()
    seasons = [
        row.season for row in examples.rows.select("season").distinct().collect()
    ]
    if not (test_seasons := select_test_seasons(seasons)):
        raise InsufficientHistoryError(
            f"a backtest needs at least 3 seasons, but found {sorted(seasons)}"
        )
    periods = {
        f"block_{i}": F.col("known_in") < season
        for i, season in enumerate(test_seasons)
    }
    cv_examples = examples.with_rows(with_blocks(examples.rows, MATCHUP_ORDER, periods))
    summary = cv_examples.summarize(*periods)
    train_sets = [
        summary.where(column, lambda block: block != NO_BLOCK) for column in periods
    ]
    selections = [
        Selection(Folds(t, column, t.bounds)) for t, column in zip(train_sets, periods)
    ]
    select_forward(cv_examples, selections, n_features)
    models = {
        season: fit_ridge(train_set.total, examples.names, selection.chosen())
        for season, train_set, selection in zip(test_seasons, train_sets, selections)
    }
    test_examples = examples.with_rows(
        examples.rows.where(F.col("season").isin(*test_seasons))
    )
    predictions = predict_by_sign(predict_by(test_examples, "season", models))
    report = feature_report(examples, dict(zip(test_seasons, selections)))
    return Study(predictions.withColumnRenamed("target", "actual"), report)


def feature_report(
    examples: Examples, selections: dict[int | None, Selection]
) -> DataFrame:
    """List each test season's candidate features in column order, flagging the selected ones.

    The season is null for a selection that applies to all seasons.
    """
    rows = []
    for season, selection in selections.items():
        chosen = selection.chosen()
        logger.info("features for %s: %s", season or "all seasons", ", ".join(chosen))
        rows += [
            (season, i, name, name in chosen)
            for i, name in enumerate(selection.folds.bounds)
        ]
    schema = "season int, feature_idx int, feature string, is_chosen boolean"
    return create_small_df(examples.rows.sparkSession, rows, schema).coalesce(1)

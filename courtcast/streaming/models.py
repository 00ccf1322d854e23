"""Incremental training and streaming inference for the ridge classifier."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from courtcast.functions.arrays import pack_numbers
from courtcast.ml.examples import Examples
from courtcast.ml.features import last_game_examples
from courtcast.ml.moments import Moments
from courtcast.ml.ridge import RidgeModel, predict_by_sign, fit_ridge, predict
from courtcast.operators.scaling import Bounds, compute_observed_bounds
from courtcast.schema import ROW_KEY, TABLE_ORDER, WIN
from courtcast.session import run_concurrently
from courtcast.sources.folders import resolve_output_folder
from courtcast.sources.store import Table
from courtcast.sources.tables import read_team_games, create_small_df, stream_table
from courtcast.streaming.runs import process_arrivals, record_new_games, reopened_games

REFIT_FEATURES = ("pts", "pts_opp", "trb", "ast", "tov", "ts_pct", "home")


@dataclass
class _Learnt:
    """Sufficient statistics for refitting the model. Their size is independent of the game count."""

    bounds: Bounds = field(default_factory=dict)
    moments: Moments | None = None

    @classmethod
    def load(cls, table: Table) -> "_Learnt":
        if not table.exists():
            return cls()
        [row] = table.read().collect()
        arrays = (row.mean, row.scatter, row.low, row.high)
        moments = Moments(row.n_rows, *map(np.array, arrays)) if row.n_rows else None
        return cls(dict(zip(row.features, map(tuple, row.bounds))), moments)

    def save(self, table: Table, batch_id: int) -> None:
        n_rows, *arrays = self.moments or (0, *[np.zeros(0)] * 4)
        row = (
            list(self.bounds),
            list(self.bounds.values()),
            n_rows,
            *(a.tolist() for a in arrays),
        )
        schema = (
            "features array<string>, bounds array<array<double>>, n_rows bigint, "
            "mean array<double>, scatter array<array<double>>, "
            "low array<double>, high array<double>"
        )
        table.replace(create_small_df(table.spark, [row], schema), batch_id)

    def update(
        self, bounds: Bounds, added: Moments | None, retracted: Moments | None
    ) -> None:
        for name, extrema in bounds.items():
            extrema = (*extrema, *self.bounds.get(name, ()))
            self.bounds[name] = (min(extrema), max(extrema))
        if added:
            self.moments = self.moments.merged(added) if self.moments else added
        if retracted:
            self.moments = self.moments.without(retracted)


def stream_ridge_refit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    features: Sequence[str] = REFIT_FEATURES,
) -> DataFrame:
    """After each micro-batch, publish a model equivalent to a full fit on all games seen so far.

    Rows that a late game may relabel are retracted from the stored moments and added back with
    their current labels. Moments for the rest of the history are not recomputed.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_ridge_refit"
    seen_table = Table(spark, f"{folder}/seen", ROW_KEY)
    state_table = Table(spark, f"{folder}/moments")
    model_table = Table(spark, f"{folder}/model")

    def compute_moments(games: DataFrame | None) -> Moments | None:
        if games is None:
            return None
        examples = last_game_examples(games, features)
        valid_rows = examples.rows.where(
            "has_result = 1 AND NOT exists(features, x -> x IS NULL)"
        )
        return examples.with_rows(valid_rows).summarize().total

    def refit(games: DataFrame, batch_id: int) -> None:
        if state_table.has_batch(batch_id):
            return
        new_games = record_new_games(seen_table, games, batch_id)
        history = seen_table.read_before(batch_id)
        affected = None if history is None else reopened_games(history, new_games)
        state = _Learnt.load(state_table)
        changes = run_concurrently(
            spark,
            lambda: compute_observed_bounds(new_games, features),
            lambda: compute_moments(
                new_games if affected is None else affected.unionByName(new_games)
            ),
            lambda: compute_moments(affected),
        )
        state.update(*changes)
        if state.moments:
            bounds = {name: state.bounds[name] for name in features}
            fit_ridge(state.moments, features, bounds).save(model_table, batch_id)
        state.save(state_table, batch_id)

    required_columns = dict.fromkeys([*TABLE_ORDER, "season", "won", *features])
    games_stream = stream_table(spark, data_dir, "team_games").select(*required_columns)
    process_arrivals(games_stream, folder, refit, [seen_table])
    model = RidgeModel.load(model_table)
    return create_small_df(
        spark, model.terms(WIN) if model else [], "term string, weight double"
    )


def stream_score_games(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Use the saved model to predict each team's next result as its latest game arrives.

    If no model has been saved yet, train one on all seasons before the latest.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_score_games"
    model_table = Table(spark, f"{folder}/model")
    if not model_table.exists() and (
        initial_model := _train_on_past_seasons(read_team_games(spark, data_dir))
    ):
        initial_model.save(model_table)
    model = RidgeModel.load(model_table)
    features = tuple(model.bounds) if model else ()
    schema = "game_id bigint, team string, season int, game_date date, predicted int, win_score double"
    predictions_table = Table(spark, f"{folder}/predictions", ROW_KEY, schema)

    games_stream = stream_table(spark, data_dir, "team_games")
    games_stream = games_stream.select(
        *ROW_KEY, "season", "game_date", pack_numbers(features).alias("features")
    )
    scored = predict_by_sign(predict(Examples(games_stream, features), model))
    process_arrivals(
        scored,
        folder,
        partial(record_new_games, predictions_table),
        [predictions_table],
    )
    return predictions_table.read().select(*ROW_KEY, "season", "win_score", "predicted")


def _train_on_past_seasons(games: DataFrame) -> RidgeModel | None:
    summary = last_game_examples(games).summarize("season", "has_result")
    past_seasons = summary.below("season", max(summary.values("season"), default=0))
    return fit_ridge(
        past_seasons.where("has_result", bool).total, summary.names, summary.bounds
    )

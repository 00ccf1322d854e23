"""Jobs that fit, save and apply the ridge classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.ml.features import last_game_examples, pregame_examples
from courtcast.ml.ridge import (
    DEFAULT_ALPHA,
    RidgeModel,
    predict_by_sign,
    fit_ridge,
    predict,
)
from courtcast.operators.form import compute_rolling_measures
from courtcast.operators.scaling import compute_feature_bounds
from courtcast.schema import ROW_KEY, WIN
from courtcast.sources.folders import materialize, resolve_output_folder
from courtcast.sources.store import Table
from courtcast.sources.tables import read_table, read_team_games, create_small_df


def ridge_fit(
    spark: SparkSession, data_dir: str, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Fit the classifier on all rows and features, and return its weights.

    In the binary case the scores are negatives of each other, so only the larger label is returned.
    """
    summary = last_game_examples(read_team_games(spark, data_dir)).summarize()
    model = fit_ridge(summary.total, summary.names, summary.bounds, alpha)
    labels = model.labels if model else ()
    output_labels = labels[1:] if len(labels) == 2 else labels
    rows = [(label, *term) for label in output_labels for term in model.terms(label)]
    return create_small_df(spark, rows, "label int, term string, weight double")


def ridge_predict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on past seasons, save and reload the model, then score the latest season."""
    folder = resolve_output_folder(spark, out_dir)
    examples = last_game_examples(read_team_games(spark, data_dir)).materialized()
    summary = examples.summarize("season")
    latest_season = max(summary.values("season"), default=0)
    model = fit_ridge(
        summary.below("season", latest_season).total, summary.names, summary.bounds
    )
    if model:
        model_table = Table(spark, f"{folder}/model")
        model.save(model_table)
        model = RidgeModel.load(model_table)
    test_rows = examples.rows.where(
        F.col("season") == latest_season if model else F.lit(False)
    )
    has_win_label = bool(model) and WIN in model.labels
    predictions = predict(examples.with_rows(test_rows), model).select(
        *ROW_KEY,
        F.col("target").alias("actual"),
        "predicted",
        F.when(F.lit(has_win_label), F.col("win_score")).alias("win_score"),
    )
    return Table(spark, f"{folder}/predictions").replace(predictions)


def next_game_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each team wins its next unplayed game, based on its latest game."""
    examples = last_game_examples(read_team_games(spark, data_dir)).materialized()
    summary = examples.summarize("has_result")
    model = fit_ridge(
        summary.where("has_result", bool).total, summary.names, summary.bounds
    )
    latest_examples = examples.with_rows(examples.rows.where("has_result = 0"))
    predictions = predict_by_sign(predict(latest_examples, model))
    return predictions.select("team", "game_id", "game_date", "win_score", "predicted")


def forecast_upcoming_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the winner of each scheduled game from both teams' pregame form."""
    games = read_team_games(spark, data_dir)
    bounds = compute_feature_bounds(games)
    team_form = compute_rolling_measures(games, list(bounds)).where(
        "get(form, 0) IS NOT NULL"
    )
    team_form = materialize(team_form.select(*ROW_KEY, "game_date", "form"))
    played = games.where("home = 1").selectExpr(
        "game_id",
        "game_date",
        "team_opp AS team_away",
        "team AS team_home",
        "int(won) AS target",
    )
    upcoming = read_table(spark, data_dir, "upcoming_games")
    all_games = played.unionByName(upcoming, allowMissingColumns=True).distinct()
    examples = pregame_examples(all_games, team_form, list(bounds)).materialized()

    is_training = "target IS NOT NULL AND NOT exists(features, x -> x IS NULL)"
    train_summary = examples.with_rows(examples.rows.where(is_training)).summarize()
    matchup_bounds = dict(zip(examples.names, 2 * list(bounds.values())))
    model = fit_ridge(train_summary.total, examples.names, matchup_bounds)
    return predict(
        examples.with_rows(examples.rows.where("target IS NULL")), model
    ).selectExpr(
        "game_id",
        "win_score AS home_score",
        "CASE WHEN win_score > 0 THEN team_home WHEN win_score <= 0 THEN team_away END AS winner",
    )

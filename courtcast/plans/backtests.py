"""Walk-forward backtests by season, including the two end-to-end modelling jobs."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtcast.ml import studies
from courtcast.ml.backtest import (
    FIRST_TEST_SEASON_INDEX,
    EstimatorLearner,
    RidgeLearner,
    accuracy,
    backtest,
    select_test_seasons,
)
from courtcast.ml.examples import Examples
from courtcast.ml.features import last_game_examples
from courtcast.ml.ridge import predict_by_sign, fit_ridge, predict_by
from courtcast.ml.selection import N_FEATURES
from courtcast.operators import exports
from courtcast.operators.form import build_scoring_matchups
from courtcast.operators.profile import home_win_rates
from courtcast.operators.scaling import IDENTITY_BOUNDS
from courtcast.schema import NO_NEXT_GAME, ROW_KEY, WIN
from courtcast.session import run_concurrently
from courtcast.sources.folders import materialize, resolve_output_folder
from courtcast.sources.store import Table
from courtcast.sources.tables import read_table, read_team_games, create_small_df

# Converges in about ten iterations. A tighter tolerance only changes a probability's third decimal.
LOGISTIC_SETTINGS = {"regParam": 0.1, "tol": 1e-3}


def last_game_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Select features from each team's latest game and backtest predictions of its next result.

    Writes the predictions, the retained and selected features, the overall accuracy and, as a
    baseline, the home and away win rates.
    """
    games = read_team_games(spark, data_dir)
    folder = f"{resolve_output_folder(spark, out_dir)}/last_game_model"
    study = studies.select_and_backtest(studies.fold_last_games(games), n_features)
    (predictions, _), _ = run_concurrently(
        spark,
        lambda: study.publish(folder),
        lambda: Table(spark, f"{folder}/win_rates").replace(home_win_rates(games)),
    )
    labelled_df = predictions.where(F.col("actual") != NO_NEXT_GAME)
    return labelled_df.select(*ROW_KEY, "season", "actual", "predicted")


def backtest_from_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Run the last-game model directly on CSV exports, inferring the stats from their headers.

    Keeps the latest line per date, team and opponent. Quarantines invalid lines and writes the
    predictions, the retained and selected features and the overall accuracy.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/backtest_from_csv"
    files = read_table(spark, data_dir, "game_exports")
    parsed_df = materialize(exports.parse_exports(files, columns=()))
    Table(spark, f"{folder}/quarantine").replace(
        exports.filter_invalid_lines(parsed_df)
    )
    headers = exports.extract_headers(
        files, exports.get_latest_lines(exports.filter_valid_lines(parsed_df))
    )
    # Columns absent from the first contributing file have nulls, and would be pruned anyway.
    header_names = headers.agg(F.min_by("names", "file_name")).first()[0] or []
    stats = [name for name in header_names if name not in exports.NON_STAT_HEADERS]
    lines = exports.get_latest_lines(
        exports.filter_valid_lines(exports.parse_exports(files, columns=stats))
    )
    measures = {
        name: F.col("stats")[stats.index(name)] if name in stats else F.col(name)
        for name in header_names
        if name in (*stats, *exports.INTEGER_MEASURES)
    }
    folded_examples = studies.fold_exported_games(materialize(lines), measures)
    predictions, _ = studies.select_and_backtest(folded_examples, n_features).publish(
        folder
    )
    return predictions.where(F.col("actual") != NO_NEXT_GAME).selectExpr(
        "game_date", "team", "game_id AS team_opp", "season", "actual", "predicted"
    )


def matchup_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Select features from both teams' form and the next venue, and backtest winner predictions."""
    folded_examples = studies.fold_matchups(read_team_games(spark, data_dir))
    study = studies.select_and_backtest(folded_examples, n_features)
    predictions, _ = study.publish(
        f"{resolve_output_folder(spark, out_dir)}/matchup_model"
    )
    return predictions.select(*ROW_KEY, "team_y", "season", "actual", "predicted")


def matchup_model_leak_free(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Backtest the matchup model, refitting pruning, scaling and feature selection per season."""
    study = studies.leak_free_matchup_study(
        read_team_games(spark, data_dir), n_features
    )
    predictions, _ = study.publish(
        f"{resolve_output_folder(spark, out_dir)}/matchup_model_leak_free"
    )
    return predictions.select(
        *ROW_KEY, "team_y", "season", "actual", "win_score", "predicted"
    )


def backtest_seasons(
    spark: SparkSession,
    data_dir: str,
    start: int = FIRST_TEST_SEASON_INDEX,
    steps: Sequence[int] = (1, 2),
) -> DataFrame:
    """List the train/test splits for each step size, with their test seasons and row counts."""
    seasons = read_team_games(spark, data_dir).groupBy("season")
    seasons = seasons.agg(
        F.count_distinct(*ROW_KEY).alias("test_rows"),
        F.min("game_date").alias("test_first_date"),
        F.max("game_date").alias("last_date"),
    )
    season_window = Window.partitionBy("step").orderBy("season")
    train_window = season_window.rowsBetween(Window.unboundedPreceding, -1)
    splits = seasons.withColumn("step", F.explode(F.lit(sorted(set(steps))))).select(
        "step",
        "season",
        (F.row_number().over(season_window) - 1).alias("season_idx"),
        F.sum("test_rows").over(train_window).alias("train_rows"),
        "test_rows",
        F.max("last_date").over(train_window).alias("train_last_date"),
        "test_first_date",
    )
    season_offset = F.col("season_idx") - start
    return splits.where((season_offset >= 0) & (F.pmod(season_offset, "step") == 0))


def season_backtest(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] | None = None,
    start: int = FIRST_TEST_SEASON_INDEX,
    step: int = 1,
) -> DataFrame:
    """Run a walk-forward backtest, predicting each season with ridge fitted on all earlier ones."""
    examples = last_game_examples(
        read_team_games(spark, data_dir), features
    ).materialized()
    summary = examples.summarize("season")
    predictions = backtest(examples, summary, summary.bounds, start=start, step=step)
    return predictions.select(*ROW_KEY, "season", "game_date", "actual", "predicted")


def backtest_accuracy(
    spark: SparkSession,
    data_dir: str,
    start: int = FIRST_TEST_SEASON_INDEX,
    step: int = 2,
) -> DataFrame:
    """Backtest every ``step``-th season and return per-season and overall (``all``) accuracy."""
    examples = last_game_examples(read_team_games(spark, data_dir)).materialized()
    summary = examples.summarize("season")
    test_seasons = select_test_seasons(summary.values("season"), start, step)
    scored_df = (
        RidgeLearner()
        .predict_seasons(examples, summary, summary.bounds, test_seasons)
        .selectExpr(
            "explode(array(string(season), 'all')) AS scope",
            "target AS actual",
            "predicted",
        )
    )
    overall_scope_df = spark.sql("SELECT 'all' AS scope")
    return accuracy(
        scored_df.unionByName(overall_scope_df, allowMissingColumns=True), "scope"
    )


def backtest_calibration(
    spark: SparkSession, data_dir: str, band_width: float = 0.1
) -> DataFrame:
    """Compare predicted and observed win rates for each bin of the backtest's win score.

    Scores are fitted to targets of +1 and -1, so the predicted win rate is ``(score + 1) / 2``.
    """
    examples = last_game_examples(read_team_games(spark, data_dir)).materialized()
    summary = examples.summarize("season")
    scored_df = backtest(examples, summary, summary.bounds).where("has_result = 1")
    return scored_df.groupBy(
        F.floor(F.col("win_score") / band_width).alias("band")
    ).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("(avg(win_score) + 1) / 2 AS promised_win_rate"),
        F.expr("avg(actual) AS win_rate"),
    )


def backtest_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the win score coefficients for each test season, to show which features drift."""
    summary = last_game_examples(read_team_games(spark, data_dir)).summarize("season")
    rows = []
    for season in select_test_seasons(summary.values("season")):
        model = fit_ridge(
            summary.below("season", season).total, summary.names, summary.bounds
        )
        rows += [(season, *term) for term in model.terms(WIN)]
    return create_small_df(spark, rows, "season int, term string, weight double")


def backtest_leak_free(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest without leakage: prune, scale and fit only on data available before each season."""
    folder = f"{resolve_output_folder(spark, out_dir)}/backtest_leak_free"
    examples = last_game_examples(read_team_games(spark, data_dir)).materialized()
    summary = examples.summarize("season", "known_in", "has_result")
    models = {}
    for season in select_test_seasons(summary.values("season")):
        train_summary = summary.where("has_result", bool).below("known_in", season)
        models[season] = fit_ridge(
            train_summary.total, examples.names, train_summary.bounds
        )
    test_df = examples.rows.where("has_result = 1").where(F.col("season").isin(*models))
    scored_df = predict_by_sign(
        predict_by(examples.with_rows(test_df), "season", models)
    )
    predictions = Table(spark, f"{folder}/predictions").replace(
        scored_df.selectExpr(
            *ROW_KEY, "season", "target AS actual", "win_score", "predicted"
        )
    )
    Table(spark, f"{folder}/accuracy").replace(accuracy(predictions))
    return predictions


def backtest_other_model(
    spark: SparkSession, data_dir: str, estimator: Estimator | None = None
) -> DataFrame:
    """Backtest any probabilistic MLlib classifier, by default logistic regression."""
    examples = last_game_examples(read_team_games(spark, data_dir)).materialized(
        "season"
    )
    summary = examples.summarize("season", "has_result")
    learner = EstimatorLearner(estimator or LogisticRegression(**LOGISTIC_SETTINGS))
    labelled_examples = examples.with_rows(examples.rows.where("has_result = 1"))
    return backtest(labelled_examples, summary, summary.bounds, learner).selectExpr(
        *ROW_KEY,
        "season",
        "actual",
        "win_probability",
        "int(win_probability > 0.5) AS predicted",
    )


def matchup_vs_home_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a model of the scoring form gap with always predicting a home win, per season."""
    matchups = build_scoring_matchups(read_team_games(spark, data_dir)).selectExpr(
        "season", "home_next", "target", "array(total_10_x - total_10_y) AS features"
    )
    examples = Examples(matchups, ("form_gap",)).materialized()
    summary = examples.summarize("season")
    test_seasons = select_test_seasons(summary.values("season"))
    scored_df = RidgeLearner().predict_seasons(
        examples, summary, {"form_gap": IDENTITY_BOUNDS}, test_seasons
    )
    return (
        predict_by_sign(scored_df)
        .groupBy("season")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(predicted = target) AS model_hits"),
            F.expr("count_if(int(home_next = 1) = target) AS home_hits"),
        )
    )

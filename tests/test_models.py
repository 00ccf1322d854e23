"""Tests for model properties not covered by comparison with the naive reference models."""

import bisect
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression

from courtcast.ml.examples import Examples, InsufficientHistoryError
from courtcast.ml.folds import block_starts
from courtcast.ml.moments import Moments
from courtcast.ml.ridge import fit_ridge
from courtcast.ml.selection import select_forward_approx
from courtcast.ml.studies import fold_last_games
from courtcast.operators.scaling import IDENTITY_BOUNDS
from courtcast.plans import archive, backtests, crawl, tuning
from courtcast.schema import WIN
from courtcast.sources.tables import read_team_games, create_small_df
from tests import made_up
from tests.naive import crawl as naive_crawl
from tests.naive import models as naive
from tests.support import assert_rows, append_rows, collect_rows


def make_examples(spark, x, y):
    df = create_small_df(
        spark, zip(x.tolist(), y.tolist()), "features array<double>, target int"
    )
    return Examples(df, tuple(f"x{i}" for i in range(x.shape[1])))


def compute_accuracy(predictions):
    return (predictions["predicted"] == predictions["actual"]).mean()


def test_two_point_ridge_fit_matches_hand_computed_weights():
    moments = Moments.of(np.array([[0.0, 5.0], [1.0, 5.0]]), np.array([0, 1]))
    model = fit_ridge(
        moments, ("x", "constant"), moments.complete_bounds(("x", "constant"))
    )
    terms = dict(model.terms(WIN))
    assert terms == {
        "x": pytest.approx(2 / 3),
        "constant": 0.0,
        "intercept": pytest.approx(-1 / 3),
    }


def test_ten_rows_split_into_test_folds_of_two():
    assert block_starts(10) == [4, 6, 8]
    assert block_starts(3) == []


@pytest.mark.parametrize("partitions", [1, 70])
def test_fit_matches_mllib_for_any_partitioning(spark, monkeypatch, partitions):
    monkeypatch.setattr("courtcast.operators.batches.FAN_IN", 8)
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 3)) + [0, 0, 2020]
    y = (x[:, 0] + rng.normal(size=300) > 0).astype(int)
    examples = make_examples(spark, x, y)
    moments = (
        examples.with_rows(examples.rows.repartition(partitions)).summarize().total
    )
    model = fit_ridge(
        moments,
        examples.names,
        dict.fromkeys(examples.names, IDENTITY_BOUNDS),
        alpha=5.0,
    )

    train_df = examples.rows.selectExpr("features", "2 * target - 1 AS label")
    train_df = train_df.withColumn("features", array_to_vector(train_df.features))
    penalty = 5.0 * np.std(2 * y - 1) / len(y)
    mllib_model = LinearRegression(
        solver="normal", standardization=False, regParam=penalty
    ).fit(train_df)
    weights = [weight for _, weight in model.terms(WIN)]
    assert weights == pytest.approx(
        [*mllib_model.coefficients, mllib_model.intercept], rel=1e-6
    )


def test_forward_selection_breaks_ties_by_feature_order(spark, tmp_path):
    rows = made_up.make_team_history("AAA", "WL" * 20)
    rows = [row | dict.fromkeys(["fga", "ast"], float(row["won"])) for row in rows]
    selection = tuning.forward_select(
        spark, append_rows(tmp_path, "team_games", rows), n_features=1
    )
    assert_rows(selection.select("feature", "hits"), [("fga", 29)])


@pytest.mark.parametrize(
    "job",
    [
        backtests.season_backtest,
        backtests.backtest_other_model,
        backtests.last_game_model,
        backtests.matchup_model,
        backtests.matchup_model_leak_free,
    ],
)
def test_backtest_requires_at_least_three_seasons(spark, tmp_path, job):
    rows = [row for row in made_up.team_games() if row["season"] < 2018]
    with pytest.raises(InsufficientHistoryError, match="at least 3 seasons"):
        job(spark, append_rows(tmp_path, "team_games", rows))


def test_backtest_accepts_features_start_and_step(spark, odd_dir):
    features = ["pts", "home"]
    expected = naive.walk_forward(
        naive.load_scaled_games(odd_dir)[0], features, start=1, step=3
    )
    assert_rows(
        backtests.season_backtest(spark, odd_dir, features, 1, 3),
        naive.to_records(expected),
    )


def test_leak_free_scores_ignore_later_seasons(spark, tmp_path):
    def predict_2019_season(name, rows):
        data_dir = append_rows(tmp_path / name, "team_games", rows)
        predictions = backtests.matchup_model_leak_free(spark, data_dir, n_features=2)
        return predictions.where("season = 2019").drop("actual")

    rows = [
        row for row in made_up.team_games() if row["season"] == row["game_date"].year
    ]
    future_overrides = {"pts": 1e4, "fg": None, "won": False}
    modified_rows = [
        row | future_overrides if row["season"] > 2019 else row for row in rows
    ]
    assert_rows(
        predict_2019_season("changed", modified_rows),
        collect_rows(predict_2019_season("plain", rows)),
    )


def test_logistic_backtest_is_calibrated_and_as_accurate_as_ridge(spark, data_dir):
    result = backtests.backtest_other_model(spark, data_dir).toPandas()
    games, features = naive.load_scaled_games(data_dir)
    ridge = naive.walk_forward(games[games["actual"] != 2], features)
    key_columns = ["game_id", "team", "season", "actual"]
    assert sorted(result[key_columns].values.tolist()) == sorted(
        ridge[key_columns].values.tolist()
    )
    assert (result["predicted"] == (result["win_probability"] > 0.5)).all()
    if len(result) >= 2000:
        likelihood = result["win_probability"].where(
            result["actual"] == 1, 1 - result["win_probability"]
        )
        assert -np.log(likelihood).mean() < 0.72
        assert -0.02 <= compute_accuracy(result) - compute_accuracy(ridge) <= 0.05


def test_matchup_accuracy_with_selected_features_is_close_to_all_features(
    spark, data_dir
):
    result = backtests.matchup_model(spark, data_dir).toPandas()
    baseline = naive.walk_forward(
        *naive.build_matchups(*naive.load_scaled_games(data_dir))
    )
    assert len(result) == len(baseline)
    assert (
        len(result) < 2000
        or -0.02 <= compute_accuracy(result) - compute_accuracy(baseline) <= 0.08
    )


def test_backtest_accepts_custom_classifier(spark, tmp_path):
    rows = [
        row
        for i in range(3)
        for row in made_up.make_team_history("AAA", "WL" * 10, 2016 + i, 100 * i)
    ]
    data_dir = append_rows(
        tmp_path, "team_games", [row | {"ast": float(row["won"])} for row in rows]
    )
    result = backtests.backtest_other_model(
        spark, data_dir, DecisionTreeClassifier(maxDepth=1)
    )
    assert [row["predicted"] == row["actual"] for row in collect_rows(result)] == [
        True
    ] * 19


def test_approx_selection_accuracy_is_close_to_exact_selection(spark, data_dir):
    selection_rows = sorted(
        collect_rows(tuning.approx_forward_select(spark, data_dir)),
        key=lambda row: row["pick_no"],
    )
    games, features = naive.load_scaled_games(data_dir)
    selected = [row["feature"] for row in selection_rows]
    assert selected == [name for name in features if name in selected]
    assert len(selected) == min(30, len(features))
    cv_accuracy = sum(naive.count_correct_by_fold(games, selected)) / (
        len(games) // 4 * 3
    )
    assert {row["set_accuracy"] for row in selection_rows} == {cv_accuracy}
    assert cv_accuracy >= naive.forward_selection_steps(games, features)[-1][-1] - 0.01


def test_early_selection_steps_minimize_held_out_squared_error(spark, odd_dir):
    cv_data = fold_last_games(read_team_games(spark, odd_dir))
    selection = select_forward_approx(
        cv_data.examples, cv_data.folds, n_features=4, counted_steps=1
    )
    games, features = naive.load_scaled_games(odd_dir)

    def compute_squared_error(names):
        x = games[names].to_numpy()
        y = games["actual"].to_numpy()
        error = 0.0
        for start in block_starts(len(games)):
            test = slice(start, start + len(games) // 4)
            scores = naive.score(x[test], naive.fit(x[:start], y[:start], [0, 1, 2]))
            error += ((scores - np.where(y[test, None] == [0, 1, 2], 1, -1)) ** 2).sum()
        return error

    selected = []
    for _ in range(3):
        errors = {
            name: compute_squared_error([*selected, name])
            for name in features
            if name not in selected
        }
        selected.append(
            next(name for name in errors if errors[name] < min(errors.values()) + 1e-9)
        )
    assert selection.in_pick_order()[:3] == selected
    assert selection.hits[-1] == sum(
        naive.count_correct_by_fold(games, selection.in_pick_order())
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_quantiles_are_within_their_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    games, measures = naive.load_labelled_games(data_dir)
    sorted_values = {
        (season, name): sorted(rows[name].dropna())
        for season, rows in games.groupby("season")
        for name in measures
    }
    profiles = collect_rows(archive.approx_measure_quantiles(spark, data_dir))
    assert len(profiles) == sum(map(bool, sorted_values.values()))
    for row in profiles:
        values = sorted_values[row["season"], row["measure"]]
        assert (row["n_values"], row["min_value"], row["max_value"]) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, quantile in [("p05", 0.05), ("p50", 0.5), ("p95", 0.95)]:
            min_rank = bisect.bisect_left(values, row[name]) + 1
            max_rank = bisect.bisect_right(values, row[name])
            tolerance = 0.01 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_frontier_size_is_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    links_by_scope = defaultdict(list)
    for _, season, games in naive_crawl.games_by_schedule(data_dir):
        for game in games:
            links_by_scope[season].append(game)
            links_by_scope["all"].append(game)
    estimates = collect_rows(crawl.approx_frontier_size(spark, data_dir))
    assert sorted(row["scope"] for row in estimates) == sorted(links_by_scope)
    for row in estimates:
        assert row["n_links"] == len(links_by_scope[row["scope"]])
        assert row["approx_games"] == pytest.approx(
            len(set(links_by_scope[row["scope"]])), rel=0.05, abs=2
        )

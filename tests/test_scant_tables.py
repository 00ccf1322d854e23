"""Test that jobs return empty or null results instead of failing on empty or very small inputs."""

import pytest

from courtcast.cli import discover_jobs
from courtcast.ml.examples import InsufficientHistoryError
from courtcast.plans import backtests, forecasts, tuning
from courtcast.sources.tables import INPUT_SCHEMAS
from courtcast.streaming import models
from tests import made_up
from tests.cases import SQL_REFERENCE_CASES, name_of
from tests.naive import models as naive
from tests.support import assert_rows, append_rows, run_sql

JOBS_REQUIRING_SEASONS = {
    "last_game_model",
    "backtest_from_csv",
    "matchup_model",
    "matchup_model_leak_free",
    "season_backtest",
    "backtest_calibration",
    "backtest_other_model",
}
EXPECTED_ROWS_FOR_EMPTY_INPUT = {
    "approx_frontier_size": [("all", 0, 0)],
    "backtest_accuracy": [("all", 0, 0, None)],
    "run_all_stages": [(0, 0, 0, 0, 0, 0, 0, None, None)],
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table, schema in (INPUT_SCHEMAS | made_up.OTHER_SCHEMAS).items():
        append_rows(folder, table, [], schema)
    for raw_folder in ("standings", "scores"):
        (folder / raw_folder).mkdir()
    return str(folder)


@pytest.mark.parametrize("name", discover_jobs())
def test_empty_tables(spark, empty_dir, name):
    job = discover_jobs()[name]
    if name in JOBS_REQUIRING_SEASONS:
        with pytest.raises(InsufficientHistoryError):
            job(spark, empty_dir)
    elif job in SQL_REFERENCE_CASES:
        assert_rows(job(spark, empty_dir), run_sql(empty_dir, SQL_REFERENCE_CASES[job]))
    else:
        assert_rows(job(spark, empty_dir), EXPECTED_ROWS_FOR_EMPTY_INPUT.get(name, []))


@pytest.mark.parametrize(
    "job",
    [
        tuning.time_series_folds,
        tuning.cv_accuracy,
        tuning.single_feature_scores,
        tuning.ridge_alpha_sweep,
        tuning.forward_select,
        tuning.approx_forward_select,
        forecasts.ridge_predict,
        backtests.backtest_leak_free,
    ],
    ids=name_of,
)
def test_three_games_in_one_season_return_empty_result(spark, tmp_path, job):
    assert_rows(
        job(
            spark,
            append_rows(
                tmp_path, "team_games", made_up.make_team_history("AAA", "WLW") * 2
            ),
        ),
        [],
    )


def test_forecast_is_null_without_labelled_rows(spark, tmp_path):
    data_dir = append_rows(
        tmp_path, "team_games", made_up.make_team_history("AAA", "W")
    )
    for job in (forecasts.next_game_forecast, models.stream_score_games):
        assert_rows(
            job(spark, data_dir).select("team", "win_score", "predicted"),
            [("AAA", None, None)],
        )


def test_win_score_is_null_when_training_data_has_no_wins(spark, tmp_path):
    rows = made_up.make_team_history("AAA", "LLL", 2016) + made_up.make_team_history(
        "AAA", "LW", 2017, first_id=3
    )
    predictions = forecasts.ridge_predict(
        spark, append_rows(tmp_path, "team_games", rows)
    )
    assert_rows(predictions, [(3, "AAA", 1, 0, None), (4, "AAA", 2, 0, None)])


def test_binary_fit_reports_weights_only_for_larger_label(spark, tmp_path):
    data_dir = append_rows(
        tmp_path, "team_games", made_up.make_team_history("AAA", "LLLL")
    )
    expected = list(naive.ridge_fit(data_dir))
    assert {label for label, _, _ in expected} == {2}
    assert_rows(forecasts.ridge_fit(spark, data_dir), expected)

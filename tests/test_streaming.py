"""Streaming output matches the batch result regardless of arrival order or failure point."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from courtcast.session import preferring
from courtcast.sources.folders import get_shared_folder
from courtcast.sources.store import Table
from courtcast.streaming import games, models
from tests import made_up
from tests.naive import models as naive_models
from tests.naive import pages as naive_pages
from tests.naive.values import STATS, parse_file_date
from tests.support import assert_rows, append_rows, read_rows, collect_rows, run_sql


def expected_ingested_pages(data_dir):
    return [
        (name, len(html), parse_file_date(name))
        for name, html in naive_pages.box_pages(data_dir)
        if html
    ]


def expected_parsed_games(data_dir):
    for row in naive_pages.parse_games(data_dir):
        max_stats = {
            f"{stat}_max": value for stat, value in zip(STATS, row["stats_max"])
        }
        yield row | dict(zip(STATS, row["stats"])) | max_stats


def make_sql_reference(sql):
    return lambda data_dir: run_sql(data_dir, sql)


@pytest.fixture
def stop_once(monkeypatch):
    """Return a function that runs a job and simulates a crash after its n-th write completes."""

    def run_until_crash(job, *job_args, after_writes=1):
        original_save, written_folders = Table._save, []

        def save_then_crash(table, writer, folder):
            original_save(table, writer, folder)
            written_folders.append(folder)
            if len(written_folders) == after_writes:
                raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Table, "_save", save_then_crash)
            job(*job_args)

    return run_until_crash


@pytest.mark.parametrize("after_writes", [2, 3])
def test_refit_recovers_from_crash_around_publishing(
    spark, tmp_path, stop_once, tiny_slices, after_writes
):
    rows = sorted(made_up.team_games(), key=lambda row: row["game_date"])
    late_rows = rows[300:500:40]
    on_time_rows = [row for row in rows[:500] if row not in late_rows]
    job_args = (
        spark,
        append_rows(tmp_path / "in", "team_games", on_time_rows),
        str(tmp_path / "out"),
    )
    models.stream_ridge_refit(*job_args)
    append_rows(job_args[1], "team_games", rows[500:] + late_rows)
    stop_once(models.stream_ridge_refit, *job_args, after_writes=after_writes)
    assert_rows(
        models.stream_ridge_refit(*job_args),
        naive_models.stream_ridge_refit(job_args[1]),
    )


def test_late_game_rewrites_only_itself_and_previous_game(spark, tmp_path):
    rows = made_up.make_team_history("AAA", "WWWLWW")
    job_args = (
        spark,
        append_rows(tmp_path / "in", "team_games", rows[:3] + rows[4:]),
        str(tmp_path / "out"),
    )
    games.stream_next_result(*job_args)
    append_rows(job_args[1], "team_games", [rows[3], rows[0]])
    games.stream_next_result(*job_args)
    latest_folder = Table(spark, f"{job_args[2]}/stream_next_result/labels").folders()[
        -1
    ]
    changed_df = spark.read.parquet(latest_folder).select(
        "game_id", "game_next", "target"
    )
    assert_rows(changed_df, [(2, 3, 0), (3, 4, 1)])


def test_scoring_reuses_saved_model_and_scores_each_row_exactly_once(
    spark, tmp_path, stop_once
):
    rows = made_up.team_games()
    job_args = (
        spark,
        append_rows(tmp_path / "in", "team_games", rows),
        str(tmp_path / "out"),
    )
    expected = naive_models.stream_score_games(job_args[1])
    models.stream_score_games(*job_args)
    append_rows(
        job_args[1], "team_games", [*rows[:50], rows[0] | {"game_id": -7}], years_old=3
    )
    stop_once(models.stream_score_games, *job_args)
    [original_prediction] = [
        row
        for row in expected
        if (row["game_id"], row["team"]) == (rows[0]["game_id"], rows[0]["team"])
    ]
    assert_rows(
        models.stream_score_games(*job_args),
        [*expected, original_prediction | {"game_id": -7}],
    )


def run_in_two_increments(spark, data_dir, tmp_path, stop_once, job, table_name):
    """Return the job's output after half of the input rows have arrived and after all have."""
    rows = read_rows(data_dir, table_name)
    landing_dir = append_rows(
        tmp_path / "in", "box_pages", read_rows(data_dir, "box_pages")
    )
    job_args = (
        spark,
        append_rows(landing_dir, table_name, rows[1::2]),
        str(tmp_path / "out"),
    )
    first_output = collect_rows(job(*job_args))
    append_rows(landing_dir, table_name, rows[::2], years_old=3)
    stop_once(job, *job_args)
    return first_output, collect_rows(job(*job_args))


def test_preferred_settings_respect_session_config_and_reset_after_outermost_block(
    spark, configure
):
    configured_key = "spark.courtcast.chosen"
    unset_key = "spark.courtcast.unset"
    configure(configured_key, "mine")
    with preferring(spark, {configured_key: "1", unset_key: "1"}):
        with preferring(spark, {unset_key: "1"}):
            assert spark.conf.get(configured_key) == "mine"
        assert spark.conf.get(unset_key) == "1"
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "mine",
        None,
    )

"""Tests for batch job outputs and idempotency."""

import csv
import datetime
import random
from pathlib import Path

import pytest

from courtcast.functions.arrays import pack_numbers
from courtcast.operators import scaling
from courtcast.plans import (
    archive,
    backtests,
    cells,
    crawl,
    exports,
    form,
    pages,
    stages,
)
from courtcast.schema import SchemaError, validate_team_games_schema
from courtcast.sources.store import Table
from courtcast.sources.tables import read_team_games
from tests import made_up
from tests.naive import crawl as naive_crawl
from tests.naive import models as naive_models
from tests.naive import pages as naive_pages
from tests.support import assert_rows, append_rows, collect_rows


def read_output_table(spark, folder, name):
    return Table(spark, f"{folder}/{name}").read()


def read_csv_files(folder):
    for path in Path(folder, "games_csv").rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            yield list(csv.reader(file))


@pytest.mark.parametrize("job", [crawl.collect_pages, crawl.store_pages])
def test_rerun_adds_no_pages(spark, odd_dir, tmp_path, job):
    first_run = collect_rows(job(spark, odd_dir, str(tmp_path)))
    assert_rows(job(spark, odd_dir, str(tmp_path)), first_run)
    assert read_output_table(spark, tmp_path, "pages").count() == len(first_run)


def test_failed_collection_resumes_after_schedule_stage(
    spark, odd_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(crawl.links, "unseen_games")
        crawl.collect_pages(spark, odd_dir, str(tmp_path))
    assert_rows(
        read_output_table(spark, tmp_path, "pages").select("folder"), [("standings",)]
    )
    assert_rows(
        crawl.collect_pages(spark, odd_dir, str(tmp_path)),
        naive_crawl.collect_pages(odd_dir),
    )


def test_parse_games_infers_stats_from_first_valid_page(spark, tmp_path):
    box_pages = [
        ("201510270BBB.html", made_up.FIXED_TIMESTAMP, made_up.box_score_html()),
        (
            "201510260BBB.html",
            made_up.FIXED_TIMESTAMP,
            made_up.box_score_html(season="none").replace("PTS", "AST"),
        ),
    ]
    pages.parse_games(
        spark,
        append_rows(tmp_path, "box_pages", box_pages),
        f"{tmp_path}/out",
        stats=None,
    )
    games = read_output_table(spark, tmp_path / "out", "team_games")
    stat_columns = [
        stat + suffix
        for suffix in ("", "_max")
        for stat in ("mp", "pts", "plus_minus", "ts_pct")
    ]
    assert games.columns[1:12] == [*stat_columns, "team", "total", "home"]
    assert_rows(
        games.select("team", "won", "pts_max_opp", *stat_columns),
        [
            ("AAA", False, 25.0, 48.0, 22.0, None, 0.52, None, 14.0, 2.0, 0.6),
            ("BBB", True, 14.0, 48.0, 25.0, None, 0.55, None, 25.0, -3.0, None),
        ],
    )
    assert_rows(
        read_output_table(spark, tmp_path / "out", "rejects"),
        [(box_pages[1][0], "no_season", box_pages[1][2])],
    )
    assert sum(len(lines) - 1 for lines in read_csv_files(tmp_path / "out")) == 2


def test_rejected_games_are_written_with_their_reason(spark, odd_dir, tmp_path):
    cells.assemble_team_games(spark, odd_dir, str(tmp_path))
    reasons = {2: "no_stat_table", 4: "bad_teams"} | dict.fromkeys(
        range(5, 12), "bad_date"
    )
    assert_rows(read_output_table(spark, tmp_path, "rejected_games"), reasons.items())
    archive_dtypes = read_team_games(spark, odd_dir).drop("loaded_at").dtypes
    assert (
        read_output_table(spark, tmp_path, "assembled_games").dtypes == archive_dtypes
    )


def test_csv_export_layout_and_overwrite(spark, odd_dir, tmp_path):
    exports.write_games_csv(spark, odd_dir, str(tmp_path))
    team_codes = [" a ", "", "two\nlines", 'q"\\', "#"]
    rows = [
        row | {"team": code, "fg": float("nan")}
        for row, code in zip(made_up.make_team_history("A", "WLWLW"), team_codes)
    ]
    result = exports.write_games_csv(
        spark, append_rows(tmp_path, "team_games", rows), str(tmp_path)
    )
    assert_rows(result.select("row_index", "team"), enumerate(team_codes))
    records = [
        dict(zip(header, line))
        for header, *lines in read_csv_files(tmp_path)
        for line in lines
    ]
    first_record = min(records, key=lambda record: record[""])
    assert list(first_record) == ["", *read_team_games(spark, odd_dir).columns[:-1]]
    assert (
        first_record["fg"],
        first_record["game_date"],
        first_record["won"],
        len(records),
    ) == ("", "2020-01-01", "True", 5)


def test_csv_export_exposes_only_latest_version_and_round_trips(
    spark, odd_dir, tmp_path
):
    out_dir = f"{tmp_path}/out"
    rows = made_up.make_team_history("A", "WLWLW")
    exports.write_games_csv(spark, odd_dir, out_dir)
    input_dir = append_rows(tmp_path, "team_games", rows)
    exported = collect_rows(exports.write_games_csv(spark, input_dir, out_dir))
    assert spark.read.csv(f"{out_dir}/games_csv", header=True).count() == 5
    loaded = exports.read_games_csv(spark, out_dir, out_dir)
    assert_rows(loaded.drop("file_name", "line_no"), exported)
    assert_rows(read_output_table(spark, out_dir, "quarantine"), [])


def test_invalid_lines_are_quarantined(spark, odd_dir, tmp_path):
    exports.read_games_csv(spark, odd_dir, str(tmp_path))
    reasons = [
        "no_team",
        "bad_date",
        "bad_result",
        "bad_season",
        "wrong_field_count",
        "bad_home",
    ]
    quarantine = read_output_table(spark, tmp_path, "quarantine").where(
        "file_name = 'b.csv' AND line != ''"
    )
    assert_rows(quarantine.select("line_no", "reason"), enumerate(reasons, start=6))


def test_merge_game_exports_is_idempotent(spark, odd_dir, tmp_path):
    exports.merge_game_exports(spark, odd_dir, f"{tmp_path}/first")
    merged = read_output_table(spark, tmp_path / "first", "merged_games").drop(
        "source_file", "action"
    )
    corrected = merged.where("team = 'NEW'").select(
        "game_id", "total", "mp", "fg_pct", "fg"
    )
    assert_rows(corrected, [(-2, 89, 240.0, 0.5, None)])
    rerun_dir = append_rows(tmp_path / "in", "game_exports", made_up.game_exports())
    merged.write.parquet(f"{rerun_dir}/team_games.parquet")
    exports.merge_game_exports(spark, rerun_dir, f"{tmp_path}/second")
    assert_rows(
        read_output_table(spark, tmp_path / "second", "merged_games").select(
            merged.columns
        ),
        collect_rows(merged),
    )


def test_training_table_is_stored_with_reusable_scaling_bounds(
    spark, odd_dir, tmp_path
):
    archive.prepare_training_table(spark, odd_dir, str(tmp_path))
    bounds = scaling.bounds_from_df(
        read_output_table(spark, tmp_path, "training_bounds")
    )
    assert list(bounds) == naive_models.load_scaled_games(odd_dir)[1]
    assert read_output_table(spark, tmp_path, "training").columns[8:] == list(bounds)
    features = ["home", "usg_pct", "blk"]
    new_row = spark.sql("SELECT 3 AS home, 7 AS usg_pct, 1 AS blk")
    assert new_row.select(
        scaling.scale_to_unit_range(pack_numbers(features), features, bounds)
    ).first()[0] == [3.0, 0.0, None]


def test_refresh_rolling_form_is_idempotent(spark, odd_dir, tmp_path):
    first_run = collect_rows(form.refresh_rolling_form(spark, odd_dir, str(tmp_path)))
    assert {row["action"] for row in first_run} == {"inserted", "updated", "kept"}
    second_run = form.refresh_rolling_form(spark, odd_dir, str(tmp_path))
    assert_rows(second_run, [row | {"action": "kept"} for row in first_run])


def test_model_job_reports_features_accuracy_and_baseline(spark, odd_dir, tmp_path):
    predictions = collect_rows(
        backtests.last_game_model(spark, odd_dir, str(tmp_path), n_features=3)
    )
    folder = tmp_path / "last_game_model"
    games, features = naive_models.load_scaled_games(odd_dir)
    selected = naive_models.selected_feature_names(games, features, 3)
    report = read_output_table(spark, folder, "features").drop("season")
    assert_rows(
        report, [(i, name, name in selected) for i, name in enumerate(features)]
    )
    n_correct = sum(row["actual"] == row["predicted"] for row in predictions)
    assert_rows(
        read_output_table(spark, folder, "accuracy"),
        [(len(predictions), n_correct, n_correct / len(predictions))],
    )
    assert_rows(
        read_output_table(spark, folder, "win_rates"),
        collect_rows(archive.home_win_rate(spark, odd_dir)),
    )


def test_schema_validation_reports_all_errors(spark, odd_dir):
    games = read_team_games(spark, odd_dir)
    with pytest.raises(SchemaError, match="won is missing; pts_opp has type string"):
        validate_team_games_schema(games.drop("won").withColumn("pts_opp", games.team))


def test_all_stages_report_counts_even_without_enough_seasons(spark, odd_dir, tmp_path):
    new_pages = naive_crawl.collect_pages(odd_dir)
    new_box_pages = [
        (row["file_name"], row["content"])
        for row in new_pages
        if row["folder"] == "scores"
    ]
    box_pages = naive_pages.box_pages(odd_dir) + new_box_pages
    n_rejected = sum(bool(naive_pages.get_reject_reason(*page)) for page in box_pages)
    counts = (
        len(new_pages) - len(new_box_pages),
        len(new_box_pages),
        len(box_pages),
        n_rejected,
        2 * (len(box_pages) - n_rejected),
    )
    for _ in range(2):
        assert_rows(
            stages.run_all_stages(spark, odd_dir, str(tmp_path)),
            [(*counts, 0, 0, None, None)],
        )


def test_all_stages_backtest_the_parsed_games(spark, tmp_path):
    rng, box_pages = random.Random(1), []
    for season in range(2016, 2020):
        for day in range(24):
            away, home = rng.sample(["AAA", "BBB", "CCC"], 2)
            name = f"{datetime.date(season, 1, day + 1):%Y%m%d}0{home}.html"
            html = made_up.box_score_html(
                away, home, rng.sample(range(80, 120), 2), season
            )
            box_pages.append((name, made_up.FIXED_TIMESTAMP, html))
    for table in ("leagues", "page_fetches", "schedule_pages"):
        append_rows(tmp_path, table, [])
    data_dir = append_rows(tmp_path, "box_pages", box_pages)
    [report] = collect_rows(stages.run_all_stages(spark, data_dir, f"{tmp_path}/out"))

    games = read_output_table(spark, tmp_path / "out", "team_games").withColumnRenamed(
        "file_name", "game_id"
    )
    games.write.parquet(f"{data_dir}/team_games.parquet")
    for model, reference_job in [
        ("last_game", naive_models.last_game_model),
        ("matchup", naive_models.matchup_model),
    ]:
        is_correct = [
            row["actual"] == row["predicted"] for row in reference_job(data_dir)
        ]
        assert report[f"{model}_rows"] == len(is_correct)
        assert report[f"{model}_accuracy"] == pytest.approx(
            sum(is_correct) / len(is_correct)
        )

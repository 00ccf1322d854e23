import random

import pytest

from courtcast import cli
from courtcast.sources.store import Table
from tests import made_up
from tests.cases import NAIVE_REFERENCE_CASES, SQL_REFERENCE_CASES
from tests.support import assert_rows, write_raw_files


def test_every_job_is_a_command():
    assert {*SQL_REFERENCE_CASES, *NAIVE_REFERENCE_CASES} < set(
        cli.discover_jobs().values()
    )
    assert "run_all_stages" in cli.build_parser().format_help()


def test_job_parameters_become_options():
    arguments = "season_backtest --data-dir in --features pts home --step 2".split()
    options = cli.build_parser().parse_args(arguments)
    assert (options.features, options.start, options.step) == (["pts", "home"], 2, 2)


def test_result_is_saved(spark, odd_dir, tmp_path):
    cli.main(
        [
            "team_history",
            "--data-dir",
            odd_dir,
            "--team",
            "NEW",
            "--save",
            f"{tmp_path}/out",
        ]
    )
    [row] = spark.read.parquet(f"{tmp_path}/out").collect()
    assert (row.game_no, row.game_id, row.target) == (1, -2, 2)


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "--data-dir", "in"])


def test_host_and_seasons_are_configurable(spark, odd_dir, tmp_path):
    site_args = "--host http://h.example --first-season 2001 --last-season 2001".split()
    cli.main(
        ["season_seeds", "--data-dir", odd_dir, *site_args, "--save", f"{tmp_path}/out"]
    )
    seeds = [
        (c, 2001, f"http://h.example/leagues/{c}_2001_games.html") for c in ("L1", "L2")
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), seeds)


def test_end_to_end_from_raw_pages_to_models_with_extra_stat(spark, tmp_path):
    rng = random.Random(1)
    pages = []
    out = tmp_path / "out"
    for season in (2016, 2017, 2018):
        for day in range(10, 20):
            html = made_up.box_score_html(
                totals=rng.sample(range(80, 120), 2), season=season
            )
            pages.append(
                (f"{season}01{day}0BBB.html", None, html.replace("TS%", "ORB"))
            )
    write_raw_files(tmp_path / "scores", pages)
    cli.main(
        f"parse_games --data-dir {tmp_path} --out-dir {out} --stats pts orb".split()
    )
    for job in ("last_game_model", "backtest_from_csv"):
        cli.main(f"{job} --data-dir {out} --out-dir {out} --n-features 2".split())
        features = {
            row.feature
            for row in Table(spark, f"{out}/{job}/features").read().collect()
        }
        assert {"orb", "orb_opp", "pts_max", "total"} <= features
        assert Table(spark, f"{out}/{job}/accuracy").read().first().n_rows == 18
    cli.main(f"discover_export_stats --data-dir {out} --out-dir {out}".split())
    assert (
        Table(spark, f"{out}/discovered_games").read().where("orb > 0.5").count() == 60
    )

"""Reference implementations of the CSV import jobs that process one line at a time."""

import csv

import pandas as pd

from tests.naive import models
from tests.naive.values import STATS, parse_date, parse_integer, number, stat_name
from tests.support import read_rows

REQUIRED_COLUMNS = (
    "team",
    "team_opp",
    "home",
    "home_opp",
    "season",
    "game_date",
    "won",
)
NON_STAT_COLUMNS = {
    *REQUIRED_COLUMNS,
    "",
    "date",
    "total",
    "total_opp",
    "index_opp",
    "game_id",
}


def cast_row(cells):
    row = {
        name: parse_integer(cells.get(name))
        for name in "total total_opp home home_opp season".split()
    }
    row |= {name: cells.get(name) or None for name in ("team", "team_opp")}
    for suffix in ("", "_max", "_opp", "_max_opp"):
        row[f"stats{suffix}"] = [number(cells.get(stat + suffix)) for stat in STATS]
    won = {"True": True, "False": False}.get(cells.get("won"))
    game_date = parse_date(cells.get("date", cells.get("game_date")))
    return row | {"game_date": game_date, "won": won, "cells": cells}


def read_games_csv(data_dir):
    """Yield the valid CSV rows, oldest export first."""
    files = sorted(
        read_rows(data_dir, "game_exports"),
        key=lambda f: (f["exported_at"], f["file_name"]),
    )
    for file in files:
        raw_lines = (file["csv_text"] or "").split("\n")
        header, *records = (next(csv.reader([line]), []) for line in raw_lines)
        for line_no, fields in enumerate(records, start=2):
            cells = list(zip(map(stat_name, header), fields))
            row = cast_row(dict(cells) | dict(reversed(cells)))
            if len(fields) == len(header) and all(
                row[name] is not None for name in REQUIRED_COLUMNS
            ):
                yield row | {"file_name": file["file_name"], "line_no": line_no}


def key_of(row):
    return row["game_date"], row["team"], row["team_opp"]


def latest_rows_by_key(data_dir):
    return {
        key_of(row): row | {"source_file": row["file_name"]}
        for row in read_games_csv(data_dir)
    }


def merge_game_exports(data_dir):
    target_rows = {
        (row["game_id"], row["team"]): row for row in read_rows(data_dir, "team_games")
    }
    source_rows = latest_rows_by_key(data_dir)
    for row in target_rows.values():
        source_row = source_rows.get(key_of(row))
        yield row | (
            source_row | {"action": "updated"}
            if source_row
            else {"action": "kept", "source_file": None}
        )
    for key in source_rows.keys() - map(key_of, target_rows.values()):
        yield source_rows[key] | {"game_id": None, "action": "inserted"}


def discover_export_stats(data_dir):
    rows = list(read_games_csv(data_dir))
    for name in {name for row in rows for name in row["cells"]} - NON_STAT_COLUMNS:
        files = {row["file_name"] for row in rows if name in row["cells"]}
        values = [
            v for row in rows if (v := number(row["cells"].get(name))) is not None
        ]
        min_max = min(values, default=None), max(values, default=None)
        yield name, len(files), len(values), len(rows) - len(values), *min_max


def backtest_from_csv(data_dir, n_features=30):
    rows = list(latest_rows_by_key(data_dir).values())
    columns = [
        name
        for row in sorted(rows, key=lambda r: r["file_name"])
        for name in row["cells"]
    ]
    stat_columns = set(columns) - NON_STAT_COLUMNS
    integer_columns = {"total", "home", "total_opp", "home_opp"}
    numeric_columns = [
        name
        for name in dict.fromkeys(columns)
        if name in stat_columns | integer_columns
    ]
    games = pd.DataFrame(
        row | {s: number(row["cells"].get(s)) for s in stat_columns} for row in rows
    )
    games = games.astype(dict.fromkeys([*numeric_columns, "won"], float))
    next_won = (
        games.sort_values(["game_date", "team_opp"]).groupby("team")["won"].shift(-1)
    )
    games = games.assign(actual=next_won.fillna(2).astype(int))
    games = games.sort_values(["game_date", "home", "team", "team_opp"])
    games, features = models.scale_features(games, numeric_columns, games)
    predictions = models.walk_forward(
        games, models.selected_feature_names(games, features, n_features)
    )
    return models.to_records(predictions[predictions["actual"] != 2])

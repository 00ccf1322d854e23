"""Feature engineering: build each model's examples from team-game rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.arrays import pack_numbers
from courtcast.ml.examples import Examples
from courtcast.operators.form import (
    FORM_GAMES,
    build_next_game_rows,
    compute_rolling_measures,
    join_opponents,
    team_timeline,
    join_form_as_of,
)
from courtcast.operators.joins import join_lookup_salted
from courtcast.operators.reshape import Layout
from courtcast.operators.scaling import IDENTITY_BOUNDS, Bounds, compute_feature_bounds
from courtcast.schema import NO_NEXT_GAME, ROW_KEY, TABLE_ORDER, measure_columns
from courtcast.session import run_concurrently
from courtcast.sources.folders import materialize

MATCHUP_ORDER = (*TABLE_ORDER, "team_y")
_SEASON_FORM = f"season_{FORM_GAMES}"


def last_game_examples(
    games: DataFrame, measures: Sequence[str] | None = None
) -> Examples:
    """Build examples with each row's measures as features and its team's next result as label.

    ``has_result`` is 0 on a team's last row, else 1. ``known_in`` is the season by whose end both
    the row and its label were known.
    """
    names = tuple(measure_columns(games) if measures is None else measures)
    df = games.select(
        *TABLE_ORDER, "season", "won", pack_numbers(names).alias("features")
    )
    df = team_timeline(games).with_next(
        df, {"won_next": "won", "season_next": "season"}
    )
    df = df.selectExpr(
        "* EXCEPT (won_next, season_next)",
        f"coalesce(int(won_next), {NO_NEXT_GAME}) AS target",
        "int(won_next IS NOT NULL) AS has_result",
        "greatest(season, season_next) AS known_in",
    )
    return Examples(df, names)


def matchup_layout(measures: Sequence[str]) -> Layout:
    """Map each array column of :func:`matchup_rows` to its feature names."""
    form = {
        f"form_{side}": [f"{name}_{FORM_GAMES}_{side}" for name in measures]
        for side in "xy"
    }
    return {"measures": list(measures), **form}


def matchup_rows(games: DataFrame, leak_free: bool = False) -> tuple[DataFrame, Bounds]:
    """Join a team's latest ``measures`` and form (x) with the form of its next opponent (y).

    Also returns the bounds of the measures in the arrays. Measures with missing values are
    dropped, unless ``leak_free`` is set, which defers pruning and scaling. Opponents are matched
    on a narrow projection, and the wide array columns are joined last.
    """

    def build_pairs() -> DataFrame:
        next_games = build_next_game_rows(games, leak_free=leak_free)
        return materialize(join_opponents(next_games, ["game_id", _SEASON_FORM]))

    def compute_forms() -> tuple[Bounds, DataFrame]:
        identity_bounds = dict.fromkeys(measure_columns(games), IDENTITY_BOUNDS)
        measure_bounds = identity_bounds if leak_free else compute_feature_bounds(games)
        return measure_bounds, compute_rolling_measures(
            games, list(measure_bounds), skip_warm_up=True
        )

    pairs, (bounds, forms) = run_concurrently(
        games.sparkSession, build_pairs, compute_forms
    )
    # Packing the arrays into one column and renaming the join keys gives both sides the same
    # plan, so Spark computes it once and reuses the shuffle.
    packed_df = forms.selectExpr(*ROW_KEY, "array(measures, form) AS arrays")
    team_df, opponent_df = (
        packed_df.toDF(f"game_id_{side}", f"team_{side}", "arrays") for side in "xy"
    )
    df = pairs.join(_force_shuffle_join(opponent_df), ["game_id_y", "team_y"])
    df = df.selectExpr("* EXCEPT (arrays)", "arrays[1] AS form_y")
    df = df.join(
        _force_shuffle_join(team_df), F.expr("game_id = game_id_x AND team = team_x")
    ).selectExpr(
        "* EXCEPT (game_id_x, team_x, arrays)",
        "arrays[0] AS measures",
        "arrays[1] AS form_x",
    )
    return df.withColumnRenamed(_SEASON_FORM, f"{_SEASON_FORM}_x"), bounds


def matchup_examples(
    games: DataFrame, leak_free: bool = False
) -> tuple[Examples, Bounds]:
    """Assemble :func:`matchup_rows` features: latest game, team form, next venue, opponent form."""
    df, measure_bounds = matchup_rows(games, leak_free)
    team_sql, opponent_sql = (
        f"form_{side}, array({_SEASON_FORM}_{side})" for side in "xy"
    )
    df = df.selectExpr(
        *MATCHUP_ORDER,
        "season",
        "target",
        "greatest(season, season_next) AS known_in",
        f"concat(measures, {team_sql}, array(double(home_next)), {opponent_sql}) AS features",
    )
    bounds = _matchup_bounds(measure_bounds)
    return Examples(df, tuple(bounds)), bounds


def _matchup_bounds(measure_bounds: Bounds) -> Bounds:
    """Return the matchup feature bounds. Form uses its measure's bounds; season is unscaled."""
    layout = matchup_layout(list(measure_bounds))
    ranges = list(measure_bounds.values())
    return {
        **measure_bounds,
        **dict(zip(layout["form_x"], ranges)),
        f"{_SEASON_FORM}_x": IDENTITY_BOUNDS,
        "home_next": measure_bounds.get("home", IDENTITY_BOUNDS),
        **dict(zip(layout["form_y"], ranges)),
        f"{_SEASON_FORM}_y": IDENTITY_BOUNDS,
    }


def pregame_examples(
    games: DataFrame, forms: DataFrame, measures: Sequence[str]
) -> Examples:
    """Build features from both teams' pregame form, home first, with nulls for missing form.

    ``games`` has ``game_date``, ``team_home`` and ``team_away``. ``forms`` holds the rows that
    have ``form``. The as-of join returns only their ids, so the arrays are shuffled once per side.
    """
    sides = {"_home": "team_home", "_away": "team_away"}
    form_keys = join_form_as_of(games, forms, sides, ["game_id"])
    form_keys = materialize(
        form_keys.withColumns({side: F.col(f"{side}.game_id") for side in sides})
    )
    df = form_keys
    for side, team_col in sides.items():
        lookup_df = _force_shuffle_join(
            forms.select(*ROW_KEY, "form").toDF(side, team_col, f"form{side}")
        )
        df = join_lookup_salted(
            df, lookup_df, [side, team_col], counted=form_keys, spread_by="game_id"
        )
    nulls = f"array_repeat(double(NULL), {len(measures)})"
    features_sql = f"concat(coalesce(form_home, {nulls}), coalesce(form_away, {nulls})) AS features"
    names = tuple(f"{name}_{FORM_GAMES}{side}" for side in sides for name in measures)
    return Examples(df.selectExpr(*games.columns, features_sql), names)


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join: Spark sizes an array as one element and would broadcast too much."""
    return df.hint("merge")

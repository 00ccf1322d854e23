"""Schema of the team-game table: one row per team per game, with opponent values as ``_opp``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
)

# Each team has one stat table of each kind. If a stat is in both, the first takes precedence.
STAT_TABLE_KINDS = ("basic", "advanced")
# Box score stats: basic table first, then advanced table.
STATS = tuple(
    "mp fg fga fg_pct fg3 fg3a ft fta ft_pct trb ast stl blk tov pts plus_minus "
    "ts_pct usg_pct ortg drtg".split()
)
# Every stat appears as a team total and a player maximum, for both the team and its opponent.
STAT_SUFFIXES = ("", "_max", "_opp", "_max_opp")
# Box plus-minus columns are only present on some pages, so stat lists exclude them.
UNSTABLE_STAT = "bpm"

ROW_KEY = ("game_id", "team")
CHRONOLOGICAL_ORDER = ("game_date", "game_id")
TABLE_ORDER = ("game_date", "game_id", "home", "team")

# Values of ``target``, the result of a team's next game.
LOSS, WIN, NO_NEXT_GAME = LABELS = (0, 1, 2)

_NON_MEASURE_COLUMNS = ("game_id", "season", "row_index", "target", "target_game")
_REQUIRED_TYPES = {
    "game_id": (IntegralType, StringType),
    "team": StringType,
    "team_opp": StringType,
    "total": NumericType,
    "total_opp": NumericType,
    "home": IntegralType,
    "home_opp": IntegralType,
    "season": IntegralType,
    "game_date": DateType,
    "won": BooleanType,
}


class SchemaError(ValueError):
    """Raised when a table is missing required columns or has columns of the wrong type."""


def quoted(name: str) -> str:
    """Quote a column name with backticks for use in SQL expressions."""
    return "`" + name.replace("`", "``") + "`"


def validate_team_games_schema(games: DataFrame) -> DataFrame:
    """Return ``games`` if it matches the team-game schema, else raise an error listing violations.

    The stat columns may differ from ``STATS``, but any standard stat present must be numeric.
    """
    actual_types = {field.name: field.dataType for field in games.schema}
    stat_columns = (stat + suffix for suffix in STAT_SUFFIXES for stat in STATS)
    expected_types = _REQUIRED_TYPES | {
        name: NumericType for name in stat_columns if name in actual_types
    }
    errors = [
        (
            f"{name} has type {actual_types[name].simpleString()}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, allowed_types in expected_types.items()
        if not isinstance(actual_types.get(name), allowed_types)
    ]
    if errors:
        raise SchemaError("not a team-game table: " + "; ".join(errors))
    return games


def measure_columns(games: DataFrame) -> list[str]:
    """Return the candidate feature columns: numeric columns that are neither keys nor labels."""
    return [
        field.name
        for field in games.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in _NON_MEASURE_COLUMNS
    ]


def team_game_ddl(stats: Sequence[str] = STATS) -> str:
    """Return the DDL schema string for the columns that follow the game ID."""
    team_fields = [
        (stat + suffix, "double") for suffix in ("", "_max") for stat in stats
    ]
    team_fields += [("team", "string"), ("total", "bigint"), ("home", "int")]
    column_defs = [
        f"{quoted(name + suffix)} {dtype}"
        for suffix in ("", "_opp")
        for name, dtype in team_fields
    ]
    return ", ".join([*column_defs, "season int", "game_date date", "won boolean"])

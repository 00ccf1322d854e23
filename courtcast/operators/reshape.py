"""Reshape game data from per-game to per-side rows, and between stat arrays and columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.schema import STAT_SUFFIXES, STATS, quoted

# Maps each array column to the column names of its elements, in order.
Layout = Mapping[str, Sequence[str]]


def stat_layout(stats: Sequence[str] = STATS) -> Layout:
    """Return the team-game array layout: ``stats``, ``stats_max`` and their ``_opp`` versions."""
    return {
        f"stats{suffix}": [stat + suffix for stat in stats] for suffix in STAT_SUFFIXES
    }


def arrays_to_columns(df: DataFrame, layout: Layout) -> DataFrame:
    """Replace each array in ``layout`` with one column per element, preserving column order."""
    select_exprs = []
    for name in df.columns:
        if name in layout:
            select_exprs += [
                f"{name}[{i}] AS {quoted(column)}"
                for i, column in enumerate(layout[name])
            ]
        else:
            select_exprs.append(quoted(name))
    return df.selectExpr(*select_exprs)


def columns_to_arrays(df: DataFrame, layout: Layout) -> DataFrame:
    """Pack columns into arrays, reversing :func:`arrays_to_columns`. Absent columns become null."""
    column_to_array = {
        column: name for name, columns in layout.items() for column in columns
    }
    existing_columns = set(df.columns)

    def build_select_expr(name: str) -> str:
        if name not in layout:
            return quoted(name)
        elements_sql = ", ".join(
            quoted(column) if column in existing_columns else "NULL"
            for column in layout[name]
        )
        return f"cast(array({elements_sql}) AS array<double>) AS {name}"

    output_order = [column_to_array.get(name, name) for name in df.columns]
    return df.selectExpr(
        *map(build_select_expr, dict.fromkeys([*output_order, *layout]))
    )


def explode_sides(games: DataFrame, key_column: str) -> DataFrame:
    """Explode each game into one row per side, with the opponent's values suffixed ``_opp``.

    ``games`` must have ``key_column``, ``season``, ``game_date`` and ``sides``, an array of two
    structs (away, then home) containing at least ``total``. A tie or a missing total counts as a
    loss for both teams. Each input row already has both sides, so no self-join is needed.
    """
    fields = games.schema["sides"].dataType.elementType.names
    return games.select("*", F.explode(F.lit([0, 1])).alias("home")).selectExpr(
        key_column,
        *[f"sides[home].{name} AS {name}" for name in fields],
        "home",
        *[f"sides[1 - home].{name} AS {name}_opp" for name in fields],
        "1 - home AS home_opp",
        "season",
        "game_date",
        "coalesce(sides[home].total > sides[1 - home].total, false) AS won",
    )

"""Build labels, rolling form features, next-game columns and opponent matchups.

Each team's rows are ordered by date, then game id. Duplicate rows are always counted once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.arrays import pack_numbers
from courtcast.operators.joins import join_lookup, lookup_as_of
from courtcast.operators.timeline import Timeline
from courtcast.schema import NO_NEXT_GAME, CHRONOLOGICAL_ORDER, ROW_KEY, TABLE_ORDER
from courtcast.sources.folders import materialize

# Rolling window size, in games, for a team's form.
FORM_GAMES = 10

_NEXT_GAME_COLUMNS = {
    "game_next": "game_id",
    "home_next": "home",
    "team_opp_next": "team_opp",
    "date_next": "game_date",
    "season_next": "season",
}


def team_timeline(games: DataFrame, window: int = FORM_GAMES) -> Timeline:
    """Build a chronological timeline partitioned by team, spanning all seasons."""
    return Timeline.plan(games, ["team"], CHRONOLOGICAL_ORDER, window)


def season_timeline(games: DataFrame, window: int = FORM_GAMES) -> Timeline:
    """Build a chronological timeline partitioned by team and season."""
    return Timeline.plan(games, ["team", "season"], CHRONOLOGICAL_ORDER, window)


def with_row_index(games: DataFrame, game_column: str = "game_id") -> DataFrame:
    """Add a global zero-based ``row_index``, ordered by date, ``game_column``, venue and team."""
    sort_columns = [game_column if name == "game_id" else name for name in TABLE_ORDER]
    return Timeline.plan(games, [], sort_columns).with_position(games, "row_index")


def with_target(games: DataFrame, timeline: Timeline | None = None) -> DataFrame:
    """Add ``target``, the result of the team's next game, and ``target_game``, that game's id."""
    timeline = timeline or team_timeline(games)
    labelled = timeline.with_next(games, {"target": "won", "target_game": "game_id"})
    return labelled.withColumn(
        "target", F.expr(f"coalesce(int(target), {NO_NEXT_GAME})")
    )


def with_rolling_means(
    games: DataFrame, columns: Sequence[str], timeline: Timeline | None = None
) -> DataFrame:
    """Add each column's rolling mean per team and season, e.g. ``total_10``."""
    timeline = timeline or season_timeline(games)
    return timeline.with_means(
        games, {f"{name}_{timeline.window}": name for name in columns}
    )


def compute_rolling_measures(
    games: DataFrame,
    measures: Sequence[str],
    window: int = FORM_GAMES,
    name: str = "form",
    skip_warm_up: bool = False,
) -> DataFrame:
    """Return each row's key with a ``measures`` array and its rolling means in the array ``name``.

    If ``name`` is ``"measures"``, the means replace the raw values. ``skip_warm_up`` drops the
    first games of each season, whose window is still incomplete.
    """
    packed = games.select(
        *ROW_KEY, "season", "game_date", pack_numbers(measures).alias("measures")
    )
    return season_timeline(games, window).with_array_means(
        packed, name, "measures", skip_warm_up
    )


def build_next_game_rows(
    games: DataFrame,
    form_column: str = "season",
    leak_free: bool = False,
    window: int = FORM_GAMES,
) -> DataFrame:
    """Return rows that have a rolling mean of ``form_column``, with their label and next game.

    By default, only each season's warm-up games lack a rolling mean. The next-game columns come
    from the team's next row that has one, so at the end of a season they describe a later game
    than the label does. With ``leak_free``, they come from the immediately following game.
    """
    timeline = team_timeline(games, window)
    required_columns = dict.fromkeys(
        [*ROW_KEY, "season", "game_date", "home", "team_opp", "won", form_column]
    )
    labelled = with_target(games.select(*required_columns), timeline)
    labelled = with_rolling_means(
        labelled, [form_column], timeline.narrowed(games, "season")
    )
    # Without range splits, all three windows share one shuffle. With splits, the first two are too
    # expensive to recompute for the next sampling pass and for each downstream consumer.
    labelled = materialize(labelled) if timeline.cuts else labelled
    has_form = F.isnotnull(f"{form_column}_{window}")
    if leak_free:
        return (
            timeline.without_copies()
            .with_next(labelled, _NEXT_GAME_COLUMNS)
            .where(has_form)
        )
    rows_with_form = labelled.where(has_form)
    return timeline.narrowed(rows_with_form).with_next(
        rows_with_form, _NEXT_GAME_COLUMNS
    )


def join_opponents(df: DataFrame, opponent_columns: Sequence[str] = ()) -> DataFrame:
    """Join each :func:`build_next_game_rows` row to the opponent's row with the same next game.

    The opponent's ``team`` and ``opponent_columns`` get the suffix ``_y``. The join key includes
    the game id because a shared team code can appear in many games on the same date.
    """
    opponents = df.select(
        "game_next",
        "date_next",
        F.col("team_opp_next").alias("team"),
        *[F.col(name).alias(f"{name}_y") for name in ("team", *opponent_columns)],
    )
    return df.join(opponents, ["game_next", "date_next", "team"])


def build_scoring_matchups(games: DataFrame, leak_free: bool = False) -> DataFrame:
    """Build matchups with both teams' rolling mean scores, the next game and the label."""
    mean_column = f"total_{FORM_GAMES}"
    return join_opponents(
        build_next_game_rows(games, "total", leak_free), [mean_column]
    ).selectExpr(
        *ROW_KEY,
        *"team_y season game_date game_next date_next home_next".split(),
        f"{mean_column} AS {mean_column}_x",
        f"{mean_column}_y",
        "target",
    )


def summarize_attrition(games: DataFrame) -> DataFrame:
    """Count the rows dropped at each step of building matchups, per season."""
    next_game_rows = build_next_game_rows(games)
    opponent_keys = next_game_rows.selectExpr(
        "game_next", "date_next", "team_opp_next AS team", "true AS is_paired"
    ).distinct()
    pairing_counts = (
        next_game_rows.join(opponent_keys, ["game_next", "date_next", "team"], "left")
        .groupBy("season")
        .agg(
            F.expr("count_if(game_next IS NULL) AS no_fixture"),
            F.expr("count(game_next) - count(is_paired) AS no_partner"),
            F.expr("count(is_paired) AS paired"),
            F.expr("count_if(is_paired AND game_next != target_game) AS label_apart"),
        )
    )
    season_counts = games.groupBy("season").agg(
        F.count_distinct(*ROW_KEY).alias("n_rows")
    )
    return (
        season_counts.join(pairing_counts, "season", "left")
        .fillna(0)
        .selectExpr(
            "season",
            "n_rows",
            "n_rows - no_fixture - no_partner - paired AS warm_up",
            *pairing_counts.columns[1:],
        )
    )


def join_form_as_of(
    games: DataFrame,
    form_history: DataFrame,
    team_columns: Mapping[str, str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Add each side's latest form from before ``game_date``, as a struct of ``value_columns``.

    ``team_columns`` maps each output column to the column of ``games`` that identifies its team.
    """
    lookup_keys = games.select(
        F.explode(F.array(*team_columns.values())).alias("team"), "game_date"
    )
    latest_form = materialize(
        lookup_as_of(
            lookup_keys, form_history, "team", "game_date", "game_id", value_columns
        )
    )
    for name, team_column in team_columns.items():
        games = join_lookup(
            games,
            latest_form.toDF(team_column, "game_date", name),
            [team_column, "game_date"],
        )
    return games


def compute_form_updates(
    existing: DataFrame, incoming: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the new and changed rows for an incremental update of the form table.

    ``existing`` holds ``columns`` and their rolling means. Only team-seasons with incoming games
    are recomputed. Incoming rows whose key already exists are ignored.
    """
    base_columns = [*ROW_KEY, "season", "game_date", *columns]
    means = F.struct(*[f"{name}_{FORM_GAMES}" for name in columns])
    team_seasons = incoming.select("team", "season").distinct()
    affected = join_lookup(existing, team_seasons, team_seasons.columns, "semi").select(
        *base_columns, means.alias("before")
    )
    new_rows = incoming.select(*base_columns).join(affected, list(ROW_KEY), "left_anti")
    recomputed = with_rolling_means(
        materialize(affected.unionByName(new_rows, allowMissingColumns=True)), columns
    )
    return recomputed.where(~F.equal_null("before", means)).select(*existing.columns)

"""Feature jobs for rolling form, next fixtures and matchups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.ml.features import matchup_layout, matchup_rows
from courtcast.operators import form, scaling
from courtcast.operators.reshape import arrays_to_columns, columns_to_arrays
from courtcast.operators.timeline import Timeline
from courtcast.schema import ROW_KEY, measure_columns
from courtcast.sources.folders import resolve_output_folder
from courtcast.sources.store import Table
from courtcast.sources.tables import read_table, read_team_games

_SCORE_COLUMNS = ("total", "total_opp")


def rolling_form(
    spark: SparkSession, data_dir: str, window: int = form.FORM_GAMES
) -> DataFrame:
    """Compute ``window``-game rolling means per team and season, including the current game."""
    games = read_team_games(spark, data_dir)
    rows = form.compute_rolling_measures(
        games, measure_columns(games), window, name="measures"
    )
    return rows.withColumnRenamed("measures", f"form_{window}")


def next_fixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop each season's warm-up rows (incomplete windows) and add the team's next remaining game."""
    return form.build_next_game_rows(read_team_games(spark, data_dir)).select(
        *ROW_KEY,
        "season",
        "game_date",
        "game_next",
        "home_next",
        "team_opp_next",
        "date_next",
    )


def next_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled matchups with both teams' pregame scoring form."""
    return form.build_scoring_matchups(read_team_games(spark, data_dir))


def matchups_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scoring form matchups whose label, opponent and venue all refer to the same game."""
    return form.build_scoring_matchups(read_team_games(spark, data_dir), leak_free=True)


def matchup_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows the matchup model drops, and those whose label comes from a different game."""
    return form.summarize_attrition(read_team_games(spark, data_dir))


def matchup_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the matchup training table: latest game, form, next venue and the opponent's form."""
    games = read_team_games(spark, data_dir)
    rows, bounds = matchup_rows(games)
    features = list(bounds)
    scaled = {
        name: scaling.scale_to_unit_range(name, features, bounds)
        for name in matchup_layout(features)
    }
    scaled["home_next"] = scaling.scale_to_unit_range(
        F.array("home_next"), ["home"], bounds
    )[0]
    rows = rows.withColumns(scaled).select(
        *ROW_KEY,
        *"team_y season game_date date_next target".split(),
        *"measures form_x season_10_x home_next form_y season_10_y".split(),
    )
    table = Table(spark, f"{resolve_output_folder(spark, out_dir)}/matchup_features")
    written = table.replace(arrays_to_columns(rows, matchup_layout(features)))
    return columns_to_arrays(
        written, matchup_layout(measure_columns(games))
    ).withColumnsRenamed(
        {"measures": "scaled", "form_x": "form_10_x", "form_y": "form_10_y"}
    )


def upcoming_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add both teams' latest scoring form to each scheduled game with an as-of join."""
    games = read_team_games(spark, data_dir).select(
        *ROW_KEY, "season", "game_date", "total"
    )
    team_form = form.with_rolling_means(games, ["total"]).where("total_10 IS NOT NULL")
    upcoming = read_table(spark, data_dir, "upcoming_games").distinct()
    sides = {"away": "team_away", "home": "team_home"}
    return form.join_form_as_of(
        upcoming, team_form, sides, ["total_10", "game_date"]
    ).selectExpr(
        *upcoming.columns,
        *[f"{side}.total_10 AS total_10_{side}" for side in sides],
        *[f"{side}.game_date AS form_date_{side}" for side in sides],
    )


def refresh_rolling_form(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: str = "2024-01-01",
) -> DataFrame:
    """Incrementally update the form table with games loaded on or after ``since``.

    If the table does not exist, it is first built from the earlier rows. Windows affected by
    late-arriving games are recomputed. Only new and changed rows are upserted; ``action`` marks
    each returned row as inserted, updated or kept.
    """
    games = read_team_games(spark, data_dir)
    columns = [*ROW_KEY, "season", "game_date", *_SCORE_COLUMNS]
    is_new = F.col("loaded_at") >= F.lit(since).cast("timestamp_ntz")
    table = Table(spark, f"{resolve_output_folder(spark, out_dir)}/form", key=ROW_KEY)
    if not table.exists():
        table.replace(
            form.with_rolling_means(
                games.where(~is_new).select(*columns), _SCORE_COLUMNS
            )
        )
    existing = table.read()
    changes = table.upsert(
        form.compute_form_updates(existing, games.where(is_new), _SCORE_COLUMNS)
    )
    existing_keys = existing.select(*ROW_KEY, F.lit("updated").alias("action"))
    actions = (
        changes.select(*ROW_KEY)
        .join(existing_keys, list(ROW_KEY), "left")
        .fillna("inserted")
    )
    refreshed = (
        table.read().join(actions, list(ROW_KEY), "left").fillna("kept", "action")
    )
    return refreshed.drop("game_date", *_SCORE_COLUMNS)


def entity_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means of event values per user and week, and add the user's next event type."""
    events = read_table(spark, data_dir, "events").where(
        "user_id IS NOT NULL AND ts IS NOT NULL"
    )
    events = events.withColumn("value", F.expr("nanvl(value, NULL)")).selectExpr(
        "user_id",
        "event_id",
        "event_type",
        "value",
        "trunc(date(ts), 'week') AS week_start",
        # Nulls sort last. Duplicate rows are kept, so break ties by source file and row index.
        """struct(
            ts, event_id, event_type IS NULL AS no_type, event_type,
            value IS NULL AS no_value, value,
            xxhash64(_metadata.file_path) AS file, _metadata.row_index AS line
        ) AS place""",
    )
    timeline = Timeline.plan(events, ["user_id"], ["place"], form.FORM_GAMES)
    rows = timeline.with_position(events, "seq_no", start=1)
    rows = timeline.without_copies().with_next(rows, {"next_event_type": "event_type"})
    rows = timeline.narrowed(events, "week_start").with_means(
        rows, {"value_10": "value"}
    )
    return rows.select(
        "user_id", "seq_no", "event_id", "week_start", "value_10", "next_event_type"
    )

"""Incrementally update team form, labels and win rates, handling late and duplicate games.

Each job first records the rows it has not seen before, then updates its output from those rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtcast.functions.arrays import pack_numbers
from courtcast.operators.form import FORM_GAMES, with_target
from courtcast.operators.profile import win_counts, with_win_rate
from courtcast.schema import CHRONOLOGICAL_ORDER, ROW_KEY
from courtcast.sources.folders import resolve_output_folder
from courtcast.sources.store import Table
from courtcast.sources.tables import stream_table
from courtcast.streaming.runs import process_arrivals, record_new_games, reopened_games

FORM_MEASURES = ("total", "total_opp", "trb", "ast", "ts_pct")


def stream_home_win_rate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each season's home and away win rates as results arrive."""
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_home_win_rate"
    group_keys = ["season", "home"]
    seen_table = Table(spark, f"{folder}/seen", ROW_KEY)
    schema = "season int, home int, n_rows bigint, wins bigint, win_rate double"
    rates_table = Table(spark, f"{folder}/rates", schema=schema)

    def update_win_rates(games: DataFrame, batch_id: int) -> None:
        new_counts = win_counts(
            record_new_games(seen_table, games, batch_id), group_keys
        )
        counts = new_counts.unionByName(rates_table.read().drop("win_rate")).groupBy(
            *group_keys
        )
        counts = counts.agg(
            F.sum("n_rows").alias("n_rows"), F.sum("wins").alias("wins")
        )
        rates_table.replace(with_win_rate(counts), batch_id)

    games_stream = stream_table(spark, data_dir, "team_games").select(
        *ROW_KEY, *group_keys, "game_date", "won"
    )
    process_arrivals(games_stream, folder, update_win_rates, [seen_table])
    return rates_table.read()


def stream_team_form(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    measures: Sequence[str] = FORM_MEASURES,
) -> DataFrame:
    """Maintain each team's current form (ten-game rolling means) per season.

    Each row stores the team's last ten games, which is all the history later batches need.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_team_form"
    group_keys = ["team", "season"]
    seen_table = Table(spark, f"{folder}/seen", ROW_KEY)
    schema = (
        "team string, season int, games bigint, last_game_id bigint, last_date date, "
        + "".join(f"{name}_{FORM_GAMES} double, " for name in measures)
        + "recent array<struct<game_date: date, game_id: bigint, values: array<double>>>"
    )
    form_table = Table(spark, f"{folder}/current_form", group_keys, schema)

    def update_form(games: DataFrame, batch_id: int) -> None:
        new_games = record_new_games(seen_table, games, batch_id)
        state = form_table.read(matching=new_games.select(*group_keys).distinct())
        form_table.upsert(_update_form_state(state, new_games, measures), batch_id)

    games_stream = stream_table(spark, data_dir, "team_games").select(
        *group_keys, *CHRONOLOGICAL_ORDER, *measures
    )
    process_arrivals(games_stream, folder, update_form, [seen_table, form_table])
    return form_table.read().drop("recent")


def _update_form_state(
    state: DataFrame, new_games: DataFrame, measures: Sequence[str]
) -> DataFrame:
    group_keys = ["team", "season"]
    counts = new_games.selectExpr(*group_keys, "1L AS games").unionByName(
        state.select(*group_keys, "games")
    )
    counts = counts.groupBy(*group_keys).agg(F.sum("games").alias("games"))
    candidates = new_games.select(
        *group_keys, *CHRONOLOGICAL_ORDER, pack_numbers(measures).alias("values")
    )
    candidates = candidates.unionByName(state.select(*group_keys, F.inline("recent")))
    # Spark applies this window limit in each task before the shuffle, so a hot key causes no skew.
    latest_first = Window.partitionBy(*group_keys).orderBy(
        *map(F.desc, CHRONOLOGICAL_ORDER)
    )
    recent_games = (
        candidates.withColumn("age", F.row_number().over(latest_first))
        .where(f"age <= {FORM_GAMES}")
        .groupBy(*group_keys)
        .agg(
            F.sort_array(
                F.collect_list(F.struct(*CHRONOLOGICAL_ORDER, "values"))
            ).alias("recent")
        )
    )
    full_window_expr = f"if(size(recent) = {FORM_GAMES}, recent.values, NULL)"
    mean_exprs = [
        f"aggregate({full_window_expr}, 0D, (sum, row) -> sum + row[{i}]) / {FORM_GAMES} AS {name}_{FORM_GAMES}"
        for i, name in enumerate(measures)
    ]
    return counts.join(recent_games, group_keys).selectExpr(
        *counts.columns,
        "element_at(recent, -1).game_id AS last_game_id",
        "element_at(recent, -1).game_date AS last_date",
        *mean_exprs,
        "recent",
    )


def stream_next_result(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label each row with its team's next result, relabelling if a late game falls in between."""
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_next_result"
    seen_table = Table(spark, f"{folder}/seen", ROW_KEY)
    schema = "game_id bigint, team string, game_date date, game_next bigint, target int"
    labels_table = Table(spark, f"{folder}/labels", ROW_KEY, schema)

    def compute_labels(games: DataFrame) -> DataFrame:
        labelled = with_target(games).withColumnRenamed("target_game", "game_next")
        return labelled.select(*ROW_KEY, "game_date", "game_next", "target")

    def update_labels(games: DataFrame, batch_id: int) -> None:
        new_games = record_new_games(seen_table, games, batch_id)
        if (history := seen_table.read_before(batch_id)) is None:
            labels_table.upsert(compute_labels(new_games), batch_id)
        else:
            affected = reopened_games(history, new_games)
            labels_table.upsert(
                compute_labels(affected.unionByName(new_games)).subtract(
                    compute_labels(affected)
                ),
                batch_id,
            )

    games_stream = stream_table(spark, data_dir, "team_games").select(
        *ROW_KEY, "game_date", "won"
    )
    process_arrivals(games_stream, folder, update_labels, [seen_table, labels_table])
    return labels_table.read()

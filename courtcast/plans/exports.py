"""CSV import and export jobs for the team-game table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.operators import exports
from courtcast.operators.joins import deduplicate_by_key
from courtcast.operators.reshape import (
    Layout,
    arrays_to_columns,
    columns_to_arrays,
    stat_layout,
)
from courtcast.schema import STATS
from courtcast.session import run_concurrently
from courtcast.sources.folders import materialize, resolve_output_folder
from courtcast.sources.games_csv import export_games
from courtcast.sources.store import Table
from courtcast.sources.tables import read_table, read_team_games, create_small_df


def write_games_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the team-game table as CSV with a header and row index, then read it back."""
    games = read_team_games(spark, data_dir).drop("loaded_at")
    exported = export_games(games, f"{resolve_output_folder(spark, out_dir)}/games_csv")
    return columns_to_arrays(exported, stat_layout())


def read_games_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stats: Sequence[str] = STATS,
) -> DataFrame:
    """Load CSV exports with schema drift into one typed table, and quarantine invalid lines."""
    folder = resolve_output_folder(spark, out_dir)
    layout = stat_layout(stats)
    parsed = _load_parsed_exports(spark, data_dir, stats)
    valid_rows = exports.filter_valid_lines(parsed).drop("exported_at")
    written = _write_with_quarantine(
        valid_rows, layout, parsed, folder, "exported_games"
    )
    return columns_to_arrays(written, layout)


def discover_export_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer the stat columns from the CSV exports and profile their completeness and range.

    Writes the valid lines with one column per stat, known or not, and quarantines invalid lines.
    """
    files = read_table(spark, data_dir, "game_exports")
    headers = exports.extract_headers(
        files, exports.filter_valid_lines(exports.parse_exports(files, ()))
    )
    fields = headers.select("file_name", F.posexplode("names").alias("place", "name"))
    stat_usage = fields.where(~fields.name.isin(*exports.NON_STAT_HEADERS)).groupBy(
        "name"
    )
    stat_usage = stat_usage.agg(
        F.min(F.struct("file_name", "place")).alias("first_seen"), F.count("*")
    )
    stat_usage = sorted(stat_usage.collect(), key=lambda stat: stat.first_seen)
    stat_names = [name for name, _, _ in stat_usage]

    parsed = materialize(exports.parse_exports(files, columns=stat_names))
    valid_rows = exports.filter_valid_lines(parsed)
    layout = {"stats": _resolve_name_collisions(stat_names, valid_rows.columns)}
    _write_with_quarantine(
        valid_rows,
        layout,
        parsed,
        resolve_output_folder(spark, out_dir),
        "discovered_games",
    )
    profile = valid_rows.select(F.posexplode("stats").alias("place", "value")).groupBy(
        "place"
    )
    profile = profile.agg(
        F.expr("count(value) AS n_values"),
        F.expr("count_if(value IS NULL) AS n_missing"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    )
    file_counts = [
        (idx, name, n_files) for idx, (name, _, n_files) in enumerate(stat_usage)
    ]
    file_counts = create_small_df(
        spark, file_counts, "place int, stat_name string, n_files bigint"
    )
    return file_counts.join(profile, "place").drop("place")


def merge_game_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stats: Sequence[str] = STATS,
) -> DataFrame:
    """Upsert late-arriving and corrected games from CSV exports into the team-game table.

    The merged table becomes visible only once fully written. Returns each row's merge action.
    """
    folder = resolve_output_folder(spark, out_dir)
    layout = stat_layout(stats)
    parsed = _load_parsed_exports(spark, data_dir, stats)
    existing = columns_to_arrays(read_team_games(spark, data_dir), layout)
    updates = exports.get_latest_lines(exports.filter_valid_lines(parsed))
    # Rows inserted by an earlier merge have no game_id, so deduplicate on the export key too.
    merged = exports.merge_exports(
        deduplicate_by_key(existing, ["game_id", *exports.EXPORT_KEY]), updates
    )
    written = _write_with_quarantine(merged, layout, parsed, folder, "merged_games")
    output_columns = "home season total total_opp won source_file action".split()
    return written.select("game_id", *exports.EXPORT_KEY, *output_columns)


def _load_parsed_exports(
    spark: SparkSession, data_dir: str, stats: Sequence[str]
) -> DataFrame:
    return materialize(
        exports.parse_exports(read_table(spark, data_dir, "game_exports"), stats)
    )


def _resolve_name_collisions(
    names: Sequence[str], reserved: Sequence[str]
) -> list[str]:
    """Append underscores to names that collide with a reserved column, such as ``file_name``."""

    def make_unique(name: str) -> str:
        return make_unique(name + "_") if name in reserved or name in names else name

    return [make_unique(name) if name in reserved else name for name in names]


def _write_with_quarantine(
    rows: DataFrame, layout: Layout, parsed: DataFrame, folder: str, name: str
) -> DataFrame:
    spark = rows.sparkSession
    written, _ = run_concurrently(
        spark,
        lambda: Table(spark, f"{folder}/{name}").replace(
            arrays_to_columns(rows, layout)
        ),
        lambda: Table(spark, f"{folder}/quarantine").replace(
            exports.filter_invalid_lines(parsed)
        ),
    )
    return written

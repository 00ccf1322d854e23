"""Build team-game rows from previously extracted cells, line scores and page metadata.

A stat table is keyed by game, team and kind. Team totals are read from its last row rather than
summed, because rates cannot be derived from the player rows. Duplicate cells are counted once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.functions.arrays import string_array_literal
from courtcast.functions.text import stat_name, to_integer, to_number, trim_whitespace
from courtcast.functions.urls import file_date, navigation_season
from courtcast.operators.joins import join_lookup
from courtcast.schema import STAT_TABLE_KINDS, ROW_KEY, UNSTABLE_STAT
from courtcast.sources.tables import deal_out

TABLE_KEY = (*ROW_KEY, "kind")
CELL_KEY = (*TABLE_KEY, "row_idx", "stat")
# Rows whose indices differ only in this many low bits are pre-aggregated before the shuffle.
RUN_BITS = 4


def with_parsed_stats(cells: DataFrame) -> DataFrame:
    """Add the normalized header as ``stat_name`` and the numeric cell value as ``stat_value``."""
    return cells.withColumns(
        {"stat_name": stat_name("stat"), "stat_value": to_number("cell")}
    )


def summarize_stat_columns(cells: DataFrame) -> DataFrame:
    """Aggregate to one row per stat table column in a single scan, partitioned by game and team.

    ``best`` is the maximum player value. If the column has a cell in the totals row, ``has_total``
    is true and ``total`` is its value. Cells are aggregated by run of consecutive rows, then by
    column, before repartitioning by side, so even a very large table is spread over many tasks.
    """
    single_row_runs = cells.withColumn("end_value", to_number("cell")).selectExpr(
        *TABLE_KEY,
        "stat",
        "row_idx + 2147483648 AS end_row",
        "end_value",
        "double(NULL) AS best",
    )
    runs = _merge_runs(single_row_runs, range(RUN_BITS))
    column_summaries = deal_out(_merge_runs(runs, range(RUN_BITS, 32)), *ROW_KEY)
    has_total = F.col("end_row") == F.max("end_row").over(
        Window.partitionBy(*TABLE_KEY)
    )
    return column_summaries.withColumn("has_total", has_total).selectExpr(
        *TABLE_KEY,
        "stat",
        "has_total",
        "if(has_total, end_value, NULL) AS total",
        "if(has_total, best, greatest(best, end_value)) AS best",
    )


def _merge_runs(runs: DataFrame, bits: range) -> DataFrame:
    """Merge each column's runs whose ``end_row`` values share all bits above ``bits``.

    A run stores its last row's value in ``end_value`` and the maximum of its other rows in
    ``best``. The last run is known only after the shuffle, but partial aggregation still works:
    every earlier ``end_row`` has a 0 in some bit where the last has a 1, so it is enough to track,
    for each bit, the maximum ``end_value`` among runs with a 0 in that bit.
    """
    merged = runs.groupBy(*TABLE_KEY, "stat", F.shiftright("end_row", bits.stop)).agg(
        F.expr("max(end_row) AS last_row"),
        F.expr("max_by(end_value, end_row) AS last_value"),
        F.expr("max(best) AS inner_best"),
        *[
            F.expr(f"max(if(getbit(end_row, {b}) = 0, end_value, NULL)) AS zero_{b}")
            for b in bits
        ],
    )
    prior_end_values_sql = ", ".join(
        f"if(getbit(last_row, {b}) = 1, zero_{b}, NULL)" for b in bits
    )
    return merged.selectExpr(
        *TABLE_KEY,
        "stat",
        "last_row AS end_row",
        "last_value AS end_value",
        f"greatest(inner_best, {prior_end_values_sql}) AS best",
    )


def infer_stat_names(cells: DataFrame) -> list[str]:
    """Infer stat names from the first game's first team, in source order, basic before advanced."""
    [[first_game_id]] = cells.agg(F.min("game_id")).collect()
    game_cells = cells.where(F.col("game_id") == first_game_id)
    team_cells = game_cells.where(
        F.col("team") == game_cells.agg(F.min("team")).scalar()
    )
    positions = team_cells.groupBy(stat_name("stat").alias("name")).agg(
        F.expr("min((kind != 'basic', col_idx)) AS place")
    )
    sorted_stats = sorted(positions.collect(), key=lambda row: (row.place, row.name))
    return [row.name for row in sorted_stats if UNSTABLE_STAT not in row.name]


def summarize_team_stats(cells: DataFrame, stats: Sequence[str]) -> DataFrame:
    """Return one row per game and team, with ``stats`` and ``stats_max`` arrays in the given order.

    Each stat comes from the basic table if it has that column, otherwise from the advanced table,
    and is null if neither has it. ``has_both_tables`` is true if the side has cells of both kinds.
    """
    # Unlisted stats all map to position 0, so the list length bounds the entries collected per side.
    position = F.array_position(string_array_literal(stats), stat_name("stat")).alias(
        "place"
    )

    def build_preferred_value_sql(column: str) -> str:
        basic, advanced = (
            f"max({column}) FILTER (WHERE kind = '{kind}')" for kind in STAT_TABLE_KINDS
        )
        return f"if(bool_or(kind = 'basic'), {basic}, {advanced}) AS {column}"

    per_stat = (
        summarize_stat_columns(cells)
        .groupBy(*ROW_KEY, position)
        .agg(
            F.expr(
                f"struct({build_preferred_value_sql('total')}, {build_preferred_value_sql('best')}) AS pair"
            ),
            F.expr("bool_or(kind = 'basic') AS in_basic"),
            F.expr("bool_or(kind = 'advanced') AS in_advanced"),
        )
    )
    sides = per_stat.groupBy(*ROW_KEY).agg(
        F.expr("map_from_entries(collect_list((place, pair))) AS by_place"),
        F.expr("bool_or(in_basic) AND bool_or(in_advanced) AS has_both_tables"),
    )
    positions_sql = f"array({', '.join(f'{i + 1}L' for i in range(len(stats)))})"
    return sides.selectExpr(
        *ROW_KEY,
        f"transform({positions_sql}, i -> by_place[i].total) AS stats",
        f"transform({positions_sql}, i -> by_place[i].best) AS stats_max",
        "has_both_tables",
    )


def parse_sheet_metadata(sheets: DataFrame) -> DataFrame:
    """Parse each game's season from its navigation links and its date from its file name."""
    season = navigation_season("nav_links")
    game_date = file_date("file_name")
    return sheets.select(
        "game_id", season.alias("season"), game_date.alias("game_date")
    )


def extract_line_score_fields(score_lines: DataFrame) -> DataFrame:
    """Extract each line's ``team`` and ``last_cell``, regardless of the number of periods."""
    return score_lines.select(
        "game_id",
        "row_idx",
        trim_whitespace(F.get("cells", 0)).alias("team"),
        F.try_element_at("cells", F.lit(-1)).alias("last_cell"),
    )


def line_score_sides(score_lines: DataFrame) -> DataFrame:
    """Build each game's ``sides`` array of (team, total) structs, ordered away then home.

    The array is null unless the game has exactly those two lines, with two different teams.
    """
    lines = extract_line_score_fields(score_lines).withColumn(
        "total", to_integer("last_cell")
    )
    games = lines.groupBy("game_id").agg(
        F.expr("min_by((team, total), row_idx) AS away"),
        F.expr("max_by((team, total), row_idx) AS home"),
        F.expr("min(row_idx) = 0 AND max(row_idx) = 1 AS has_two_lines"),
    )
    is_valid = (
        "has_two_lines AND away.team != home.team AND '' NOT IN (away.team, home.team)"
    )
    return games.selectExpr(
        "game_id", f"if({is_valid}, array(away, home), NULL) AS sides"
    )


def assemble_games(
    cells: DataFrame, score_lines: DataFrame, sheets: DataFrame, stats: Sequence[str]
) -> DataFrame:
    """Return one row per game in any input, with its ``sides`` and a ``reason`` if rejected."""
    lines = line_score_sides(score_lines).selectExpr(
        "game_id", "posexplode_outer(sides)"
    )
    lines = lines.selectExpr("game_id", "pos AS home", "col.*")
    sides = lines.join(summarize_team_stats(cells, stats), list(ROW_KEY), "full")

    def build_side_sql(home: int) -> str:
        return (
            "first(struct(stats, stats_max, team, total)) "
            f"FILTER (WHERE has_both_tables AND home = {home})"
        )

    combined = sides.unionByName(parse_sheet_metadata(sheets), allowMissingColumns=True)
    games = combined.groupBy("game_id").agg(
        F.expr("max(season) AS season"),
        F.expr("max(game_date) AS game_date"),
        F.expr("count(home) > 0 AS has_teams"),
        F.expr(f"array({build_side_sql(0)}, {build_side_sql(1)}) AS sides"),
    )
    rejection_reason_sql = """CASE
        WHEN game_date IS NULL THEN 'bad_date'
        WHEN NOT has_teams THEN 'bad_teams'
        WHEN sides[0] IS NULL OR sides[1] IS NULL THEN 'no_stat_table'
        WHEN season IS NULL THEN 'no_season'
    END"""
    return games.withColumn("reason", F.expr(rejection_reason_sql)).drop("has_teams")


def find_point_discrepancies(cells: DataFrame, score_lines: DataFrame) -> DataFrame:
    """Return sides whose reported points, player sum and final score disagree or are missing."""
    basic_cells = cells.where("kind = 'basic'")
    last_rows = basic_cells.groupBy(*ROW_KEY).agg(F.max("row_idx").alias("last_row"))
    points = (
        basic_cells.where(F.col("stat").rlike(r"(?i)\Apts\z"))
        .select(*CELL_KEY, "cell")
        .distinct()
    )
    point_totals = (
        join_lookup(points, last_rows, ROW_KEY, "inner")
        .withColumn("points", to_number("cell"))
        .groupBy(*ROW_KEY)
        .agg(
            F.expr("max(points) FILTER (WHERE row_idx = last_row) AS pts_total"),
            F.expr("sum(points) FILTER (WHERE row_idx < last_row) AS pts_players"),
        )
    )
    scores = extract_line_score_fields(score_lines).groupBy(*ROW_KEY)
    scores = scores.agg(F.min_by(to_number("last_cell"), "row_idx").alias("line_total"))
    discrepancy_sql = """CASE
        WHEN pts_total IS NULL OR pts_players IS NULL OR line_total IS NULL THEN 'missing'
        WHEN pts_total != pts_players OR pts_total != line_total THEN 'mismatch'
    END"""
    sides = (
        last_rows.drop("last_row")
        .join(point_totals, [*ROW_KEY], "left")
        .join(scores, [*ROW_KEY], "left")
    )
    return sides.withColumn("problem", F.expr(discrepancy_sql)).where(
        "problem IS NOT NULL"
    )


def count_stat_presence(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Count the stat tables with and without each stat column, per season and table kind."""
    headers = cells.select(*TABLE_KEY, "stat").distinct()
    # Add a null sentinel name per table so that one pass counts both tables and columns.
    name_expr = F.explode(F.array(stat_name("stat"), F.lit(None))).alias("stat_name")
    stat_names = headers.select(*TABLE_KEY, name_expr).distinct()
    seasons = parse_sheet_metadata(sheets).select("game_id", "season").dropna()
    counts = (
        stat_names.join(seasons, "game_id")
        .groupBy("season", "kind", "stat_name")
        .count()
    )
    return counts.selectExpr(
        "season",
        "kind",
        "stat_name",
        "count AS tables_with",
        "max(count) OVER (PARTITION BY season, kind) - count AS tables_without",
    ).where("stat_name IS NOT NULL")

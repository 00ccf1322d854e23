"""Parse team-game CSV exports from other parse runs and merge them into the archive.

Each file has its own header, which may have duplicate, missing, extra or reordered columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.functions.arrays import (
    bind_once,
    with_pushdown_barrier,
    string_array_literal,
)
from courtcast.functions.delimited import split_fields, split_lines
from courtcast.functions.text import stat_name, to_date, to_integer, to_number
from courtcast.operators.joins import join_lookup
from courtcast.operators.reshape import stat_layout
from courtcast.schema import STATS
from courtcast.sources.tables import deal_out

# Exports have no game id, so rows are keyed by date and teams.
EXPORT_KEY = ("game_date", "team", "team_opp")
# Deduplication keeps the last line per key in this order.
EXPORT_ORDER = ("exported_at", "file_name", "line_no")
LINES_PER_RUN = 1000

_BASE_HEADERS = (
    "team total home team_opp total_opp home_opp season date game_date won".split()
)
# Identifier columns, which are neither stats nor measures.
_ID_HEADERS = ["", "index_opp", "game_id"]
NON_STAT_HEADERS = (*_BASE_HEADERS, *_ID_HEADERS)
INTEGER_MEASURES = ("total", "home", "total_opp", "home_opp")
_REJECTION_REASON_SQL = """CASE
    WHEN NOT fits_header THEN 'wrong_field_count'
    WHEN coalesce(team, '') = '' OR coalesce(team_opp, '') = '' THEN 'no_team'
    WHEN home IS NULL OR home_opp IS NULL THEN 'bad_home'
    WHEN season IS NULL THEN 'bad_season'
    WHEN game_date IS NULL THEN 'bad_date'
    WHEN won IS NULL THEN 'bad_result'
END"""


def parse_exports(
    files: DataFrame, stats: Sequence[str] = STATS, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse ``file_name, exported_at, csv_text`` rows into one typed row per data line.

    The values of ``stats`` are packed into the four stat arrays. If ``columns`` is given, those
    columns, which may have any names, are packed into a single ``stats`` array instead.
    Invalid lines get a rejection ``reason`` and keep their raw text in ``line``.
    """
    layout = stat_layout(stats) if columns is None else {"stats": columns}
    selected_headers = [
        *_BASE_HEADERS,
        *(name for names in layout.values() for name in names),
    ]

    def get_cell(name: str) -> Column:
        return F.get("cells", selected_headers.index(name))

    def parse_integer(name: str, dtype: str) -> Column:
        return to_integer(get_cell(name), dtype, thousands="").alias(name)

    def parse_stat_array(name: str) -> Column:
        start = len(_BASE_HEADERS) + list(layout).index(name) * len(layout[name])
        raw_values = F.slice("cells", start + 1, len(layout[name]))
        return F.transform(
            raw_values, lambda text: to_number(text, thousands="")
        ).alias(name)

    def parse_side(suffix: str) -> list[Column]:
        return [
            *[
                parse_stat_array(name)
                for name in (f"stats{suffix}", f"stats_max{suffix}")
                if name in layout
            ],
            get_cell(f"team{suffix}").alias(f"team{suffix}"),
            parse_integer(f"total{suffix}", "bigint"),
            parse_integer(f"home{suffix}", "int"),
        ]

    parsed = _explode_data_lines(files, selected_headers).select(
        "file_name",
        "line_no",
        *parse_side(""),
        *parse_side("_opp"),
        parse_integer("season", "int"),
        to_date(F.coalesce(get_cell("date"), get_cell("game_date"))).alias("game_date"),
        F.try_element_at(
            F.expr("map('True', true, 'False', false)"), get_cell("won")
        ).alias("won"),
        "exported_at",
        "line",
        "fits_header",
    )
    validated = parsed.withColumn(
        "reason", with_pushdown_barrier(F.expr(_REJECTION_REASON_SQL))
    ).drop("fits_header")
    return validated.withColumn("line", F.expr("if(reason IS NULL, NULL, line)"))


def _explode_data_lines(files: DataFrame, selected_headers: Sequence[str]) -> DataFrame:
    """Return one row per data line, with ``selected_headers`` values in ``cells`` (null if absent).

    Headers are resolved once per file. Lines are then repartitioned in chunks, so that an
    unusually large file is not parsed by a single task.
    """

    def resolve_header(names: Column) -> Column:
        indices = F.transform(
            string_array_literal(selected_headers),
            lambda name: F.array_position(names, name) - 1,
        )
        return F.struct(
            indices.cast("array<int>").alias("places"), F.size(names).alias("width")
        )

    chunk_starts_sql = f"sequence(1, size(lines), {LINES_PER_RUN})"
    chunk_sql = f"struct(start AS start, slice(lines, start, {LINES_PER_RUN}) AS run)"
    return (
        files.where("csv_text != ''")
        .select("file_name", "exported_at", split_lines("csv_text").alias("lines"))
        .withColumn(
            "header", bind_once(_header_names(F.get("lines", 0)), resolve_header)
        )
        .selectExpr(
            "* EXCEPT (lines)",
            f"inline(transform({chunk_starts_sql}, start -> {chunk_sql}))",
        )
        .transform(deal_out, "file_name", "start")
        .selectExpr("* EXCEPT (run)", "posexplode(run) AS (offset, line)")
        .withColumn("line_no", F.expr("start + offset"))
        .where("line_no > 1 AND line != ''")
        .withColumn("fields", split_fields(F.col("line")))
        .selectExpr(
            "*",
            "transform(header.places, i -> get(fields, i)) AS cells",
            "size(fields) = header.width AS fits_header",
        )
    )


def _header_names(line: Column) -> Column:
    return F.transform(split_fields(line), lambda text: stat_name(text))


def extract_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``file_name`` and the distinct column ``names`` for each file present in ``lines``."""
    header = F.get(split_lines(F.substring_index("csv_text", "\n", 1)), 0)
    headers = files.select(
        "file_name", F.array_distinct(_header_names(header)).alias("names")
    )
    return headers.join(lines.select("file_name").distinct(), "file_name", "left_semi")


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the rows from :func:`parse_exports` that passed validation."""
    return parsed.where("reason IS NULL").drop("reason", "line")


def filter_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the rows from :func:`parse_exports` that should be quarantined."""
    return parsed.where("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "line"
    )


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return the most recently exported line for each date, team and opponent."""
    payload = F.struct(*[name for name in lines.columns if name not in EXPORT_KEY])
    latest = lines.groupBy(*EXPORT_KEY).agg(
        F.max_by(payload, F.struct(*EXPORT_ORDER)).alias("latest")
    )
    return latest.select(*EXPORT_KEY, "latest.*").select(*lines.columns)


def merge_exports(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the output of :func:`get_latest_lines` into team-game rows with stat arrays.

    Each line updates all existing rows with its key, preserving their ``game_id`` and
    ``loaded_at``. Unmatched lines are inserted without an id. Adds ``source_file`` and ``action``.
    """
    value_columns = [
        name
        for name in existing.columns
        if name in updates.columns and name not in EXPORT_KEY
    ]
    packed_updates = updates.select(
        *EXPORT_KEY, F.struct("file_name", *value_columns).alias("line")
    )
    kept_or_updated = join_lookup(existing, packed_updates, EXPORT_KEY).selectExpr(
        *[
            (
                f"if(line IS NULL, {name}, line.{name}) AS {name}"
                if name in value_columns
                else name
            )
            for name in existing.columns
        ],
        "line.file_name AS source_file",
        "if(line IS NULL, 'kept', 'updated') AS action",
    )
    matched_keys = (
        existing.join(packed_updates, [*EXPORT_KEY], "left_semi")
        .select(*EXPORT_KEY)
        .distinct()
    )
    inserted = updates.join(matched_keys, [*EXPORT_KEY], "left_anti").selectExpr(
        *EXPORT_KEY,
        *value_columns,
        "exported_at AS loaded_at",
        "file_name AS source_file",
        "'inserted' AS action",
    )
    return kept_or_updated.unionByName(inserted, allowMissingColumns=True)

"""DuckDB reference queries for the cell jobs. Tests compare them with the job output."""

from courtcast.plans.archive_sql import format_per_column
from courtcast.schema import STATS


def _regex_cast_sql(expr: str, pattern: str, sql_type: str) -> str:
    return f"try_cast(regexp_extract(replace(trim({expr}), ',', ''), '^{pattern}$') AS {sql_type})"


def _parse_number_sql(expr: str) -> str:
    return _regex_cast_sql(expr, r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", "DOUBLE")


_CELLS_CTE = f"""
cells AS (
    SELECT *, replace(replace(lower(stat), '%', '_pct'), '+/-', 'plus_minus') AS stat_name,
        {_parse_number_sql("cell")} AS stat_value,
        row_idx = max(row_idx) OVER (PARTITION BY game_id, team, kind) AS is_total
    FROM (SELECT DISTINCT * FROM stat_cells)
), preferred AS (
    FROM cells QUALIFY kind = max(kind) OVER (PARTITION BY game_id, team, stat_name)
)"""

_TEAM_TOTAL_EXPR = "max(stat_value) FILTER (stat_name = '{0}' AND is_total)"
_PLAYER_MAX_EXPR = "max(stat_value) FILTER (stat_name = '{0}' AND NOT is_total)"

_SHEETS_CTE = r"""
sheets AS (
    SELECT game_id,
        try_cast(regexp_extract(
            split_part(list_filter(nav_links, lambda link: link IS NOT NULL)[2], '/', -1),
            '^(\d+)(_|$)', 1
        ) AS INT) AS season,
        try_strptime(regexp_extract(file_name, '^\d{8}'), '%Y%m%d')::DATE AS game_date
    FROM game_sheets
)"""

_LINE_SCORES_CTE = f"""{_SHEETS_CTE}, lines AS (
    SELECT DISTINCT game_id, row_idx, trim(cells[1]) AS team, cells[-1] AS last_cell,
        {_regex_cast_sql("cells[-1]", "[+-]?[0-9]+", "BIGINT")} AS total
    FROM score_lines
), mirrored AS (
    SELECT game_id, a.row_idx AS home, a.team, a.total, b.team AS team_opp, b.total AS total_opp,
        b.row_idx AS home_opp, coalesce(a.total > b.total, false) AS won, season, game_date
    FROM lines a JOIN lines b USING (game_id) LEFT JOIN sheets USING (game_id)
    WHERE a.team != b.team AND a.team != '' AND b.team != '' AND game_id IN (
        SELECT game_id FROM lines GROUP BY game_id HAVING list(row_idx ORDER BY row_idx) = [0, 1]
    )
)"""

COERCE_STAT_CELLS_SQL = f"""
WITH {_CELLS_CTE} SELECT game_id, team, kind, row_idx, stat, player, stat_name, stat_value FROM cells
"""

TEAM_TOTALS_SQL = f"""
WITH {_CELLS_CTE}
SELECT game_id, team, kind, stat, stat_name, stat_value AS total_value FROM cells WHERE is_total
"""

PLAYER_MAXIMA_SQL = f"""
WITH {_CELLS_CTE}
SELECT game_id, team, kind, stat, stat_name || '_max' AS stat_name,
    max(stat_value) FILTER (NOT is_total) AS max_value
FROM cells GROUP BY ALL
"""

CONFORM_STATS_SQL = f"""
WITH {_CELLS_CTE}, wanted AS (
    SELECT game_id, team, unnest((
        SELECT list(DISTINCT stat_name) FROM cells
        WHERE (game_id, team) = (SELECT min((game_id, team)) FROM cells)
            AND NOT contains(stat_name, 'bpm')
    )) AS stat_name
    FROM (SELECT DISTINCT game_id, team FROM cells)
), found AS (
    SELECT game_id, team, stat_name, max(stat_value) FILTER (is_total) AS total,
        max(stat_value) FILTER (NOT is_total) AS best
    FROM wanted LEFT JOIN preferred USING (game_id, team, stat_name) GROUP BY ALL
)
SELECT game_id, team, stat_name, total AS stat_value FROM found
UNION ALL SELECT game_id, team, stat_name || '_max', best FROM found
"""

TEAM_SUMMARY_WIDE_SQL = f"""
WITH {_CELLS_CTE}
SELECT game_id, team, {format_per_column(_TEAM_TOTAL_EXPR + " AS {0}", STATS)}, {format_per_column(_PLAYER_MAX_EXPR + " AS {0}_max", STATS)}
FROM preferred GROUP BY game_id, team
"""

MIRROR_LINE_SCORES_SQL = f"WITH {_LINE_SCORES_CTE} SELECT * FROM mirrored"

ASSEMBLE_TEAM_GAMES_SQL = f"""
WITH {_CELLS_CTE}, {_LINE_SCORES_CTE}, sides AS (
    SELECT game_id, team, [{format_per_column(_TEAM_TOTAL_EXPR, STATS)}] AS stats, [{format_per_column(_PLAYER_MAX_EXPR, STATS)}] AS stats_max
    FROM preferred SEMI JOIN (
        SELECT game_id, team FROM cells GROUP BY ALL HAVING count(DISTINCT kind) = 2
    ) USING (game_id, team)
    GROUP BY game_id, team
)
SELECT m.game_id, a.stats, a.stats_max, m.team, total, home, b.stats AS stats_opp,
    b.stats_max AS stats_max_opp, team_opp, total_opp, home_opp, season, game_date, won
FROM mirrored m
JOIN sides a ON a.game_id = m.game_id AND a.team = m.team
JOIN sides b ON b.game_id = m.game_id AND b.team = m.team_opp
WHERE season IS NOT NULL AND game_date IS NOT NULL
"""

RECONCILE_TOTALS_SQL = f"""
WITH {_CELLS_CTE}, {_LINE_SCORES_CTE}, points AS (
    SELECT game_id, team, {_TEAM_TOTAL_EXPR.format("pts")} AS pts_total,
        sum(stat_value) FILTER (stat_name = 'pts' AND NOT is_total) AS pts_players
    FROM cells WHERE kind = 'basic' GROUP BY game_id, team
), scores AS (
    SELECT game_id, team, {_parse_number_sql("last_cell")} AS line_total FROM lines
    QUALIFY row_idx = min(row_idx) OVER (PARTITION BY game_id, team)
)
SELECT *, if(pts_total + pts_players + line_total IS NULL, 'missing', 'mismatch') AS problem
FROM points LEFT JOIN scores USING (game_id, team)
WHERE (pts_total = pts_players AND pts_total = line_total) IS NOT TRUE
"""

STAT_SCHEMA_DRIFT_SQL = f"""
WITH {_CELLS_CTE}, {_SHEETS_CTE}, dated AS (
    FROM cells JOIN sheets USING (game_id) WHERE season IS NOT NULL
), sizes AS (
    SELECT season, kind, count(DISTINCT (game_id, team)) AS n_tables FROM dated GROUP BY ALL
)
SELECT season, kind, stat_name, count(DISTINCT (game_id, team)) AS tables_with,
    min(n_tables) - tables_with AS tables_without, stat_name IN {STATS} AS is_listed
FROM dated JOIN sizes USING (season, kind) GROUP BY season, kind, stat_name
"""

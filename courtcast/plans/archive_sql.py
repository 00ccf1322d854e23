"""DuckDB reference queries for the archive jobs. Tests compare them with the job output."""

from courtcast.schema import STATS

_SIDE_COLUMNS = [*STATS, *(f"{stat}_max" for stat in STATS), "team", "total", "home"]
_BOTH_SIDES_COLUMNS = [*_SIDE_COLUMNS, *(f"{name}_opp" for name in _SIDE_COLUMNS)]
_COLUMNS = ["game_id", *_BOTH_SIDES_COLUMNS, "season", "game_date", "won", "loaded_at"]
MEASURES = [name for name in _BOTH_SIDES_COLUMNS if not name.startswith("team")]


def format_per_column(template: str, names=MEASURES, separator: str = ", ") -> str:
    """Format ``template`` with each column name as ``{0}`` and join the results."""
    return separator.join(template.format(name) for name in names)


# CTEs: ``games`` deduplicates and replaces NaN with null; ``labelled`` adds labels and a row index.
# Match NaN as a string: DuckDB optimizes isnan away based on Parquet statistics, which omit NaN.
GAMES_CTE = f"""
games AS (
    SELECT DISTINCT * REPLACE ({format_per_column("if({0}::VARCHAR LIKE '%nan', NULL, {0}) AS {0}")})
    FROM team_games
), labelled AS (
    SELECT *,
        coalesce(lead(won) OVER career::INT, 2) AS target,
        lead(game_id) OVER career AS target_game,
        row_number() OVER (ORDER BY game_date, game_id, home, team) - 1 AS row_index
    FROM games
    WINDOW career AS (PARTITION BY team ORDER BY game_date, game_id)
)"""

_SCALED_EXPR = (
    "if(max({0}) OVER () = min({0}) OVER (), {0} * 0, "
    "({0} - min({0}) OVER ()) / (max({0}) OVER () - min({0}) OVER ()))::DOUBLE"
)
PRUNED_AND_SCALED_EXPR = (
    f"if(count({{0}}) OVER () = count(*) OVER (), {_SCALED_EXPR}, NULL)"
)

ORDER_GAMES_SQL = (
    f"WITH {GAMES_CTE} SELECT game_id, team, game_date, home, row_index FROM labelled"
)

NEXT_RESULT_LABELS_SQL = f"""
WITH {GAMES_CTE} SELECT game_id, team, season, game_date, won, target FROM labelled
"""

TEAM_HISTORY_SQL = f"""
WITH {GAMES_CTE}
SELECT row_number() OVER (ORDER BY game_date, game_id) AS game_no,
    game_id, season, game_date, team_opp, home, total, total_opp, won, target
FROM labelled WHERE team = 'GUEST'
"""

LABEL_BALANCE_SQL = f"""
WITH {GAMES_CTE}, counts AS (
    SELECT 'won' AS column_name, won::VARCHAR AS label, count(*) AS n_rows FROM labelled GROUP BY 2
    UNION ALL
    SELECT 'target', target::VARCHAR, count(*) FROM labelled GROUP BY 2
)
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, label)::INT AS place
FROM counts
"""

NULL_COUNTS_SQL = f"""
WITH {GAMES_CTE}, counts AS (
    SELECT unnest({_COLUMNS}) AS column_name,
        unnest([{format_per_column("count(*) - count({0})", _COLUMNS)}]) AS n_missing, count(*) AS n_rows
    FROM games
)
SELECT column_name, n_missing, n_missing / n_rows AS share_missing FROM counts WHERE n_missing > 0
"""

FEATURE_COLUMNS_SQL = f"""
WITH {GAMES_CTE}, measures AS (
    SELECT unnest({MEASURES}) AS column_name,
        unnest([{format_per_column("count({0}) = count(*)")}]) AS is_complete,
        unnest([{format_per_column("min({0})::DOUBLE")}]) AS low, unnest([{format_per_column("max({0})::DOUBLE")}]) AS high
    FROM games
), places AS (
    SELECT unnest({_COLUMNS}) AS column_name, unnest(range({len(_COLUMNS)}))::INT AS column_idx
)
SELECT column_name, column_idx,
    CASE is_complete WHEN true THEN 'feature' WHEN false THEN 'dropped' ELSE 'excluded' END AS role,
    if(is_complete, low, NULL) AS min_value, if(is_complete, high, NULL) AS max_value
FROM places LEFT JOIN measures USING (column_name)
"""

HOME_WIN_RATE_SQL = f"""
WITH {GAMES_CTE}
SELECT home, count(*) AS n_rows, count(*) FILTER (won) AS wins, avg(won::INT) AS win_rate
FROM games GROUP BY home
"""

MINMAX_SCALE_SQL = f"WITH {GAMES_CTE} SELECT game_id, team, [{format_per_column(_SCALED_EXPR)}] AS scaled FROM games"

PREPARE_TRAINING_TABLE_SQL = f"""
WITH {GAMES_CTE}
SELECT game_id, team, team_opp, season, game_date, won, row_index, target,
    [{format_per_column(PRUNED_AND_SCALED_EXPR)}] AS scaled
FROM labelled
"""

_SIDE_MISMATCH_CONDITION = (
    "a.{0} IS DISTINCT FROM h.{0}_opp OR a.{0}_opp IS DISTINCT FROM h.{0}"
)

VALIDATE_TEAM_GAMES_SQL = f"""
WITH {GAMES_CTE}, lopsided AS (
    SELECT game_id FROM games GROUP BY game_id HAVING list(home ORDER BY home) != [0, 1]
)
SELECT game_id, 'repeated' AS problem FROM team_games GROUP BY game_id, team HAVING count(*) > 1
UNION SELECT game_id, 'not_two_sides' FROM lopsided
UNION SELECT game_id, 'sides_disagree' FROM games a JOIN games h USING (game_id)
    WHERE a.home = 0 AND h.home = 1 AND game_id NOT IN (FROM lopsided)
        AND (a.season != h.season OR a.game_date != h.game_date OR {format_per_column(_SIDE_MISMATCH_CONDITION, _SIDE_COLUMNS, " OR ")})
UNION SELECT game_id, 'no_total' FROM games WHERE total IS NULL OR total_opp IS NULL
UNION SELECT game_id, 'tie' FROM games WHERE total = total_opp
UNION SELECT game_id, 'wrong_won' FROM games WHERE won != coalesce(total > total_opp, false)
"""

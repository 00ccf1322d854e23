"""DuckDB reference queries that compute the game streams' final tables from the full dataset."""

from courtcast.plans.archive_sql import GAMES_CTE, format_per_column
from courtcast.plans.form_sql import ROLLING_WINDOW_CLAUSE, ROLLING_MEAN_EXPR

CURRENT_TEAM_FORM_SQL = f"""
WITH {GAMES_CTE}
SELECT team, season, count(*) OVER (PARTITION BY team, season) AS games,
    game_id AS last_game_id, game_date AS last_date,
    {format_per_column(ROLLING_MEAN_EXPR + " AS {0}_10", ["total", "total_opp", "trb", "ast", "ts_pct"])}
FROM games WINDOW {ROLLING_WINDOW_CLAUSE}
QUALIFY row_number() OVER (PARTITION BY team, season ORDER BY game_date DESC, game_id DESC) = 1
"""

NEXT_RESULTS_SQL = f"""
WITH {GAMES_CTE} SELECT game_id, team, game_date, target_game AS game_next, target FROM labelled
"""

SEASON_WIN_RATES_SQL = f"""
WITH {GAMES_CTE}
SELECT season, home, count(*) AS n_rows, count(*) FILTER (won) AS wins, avg(won::INT) AS win_rate
FROM games GROUP BY season, home
"""

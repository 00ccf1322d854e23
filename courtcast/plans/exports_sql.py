"""DuckDB reference query used to test the CSV export round trip."""

from courtcast.plans.archive_sql import GAMES_CTE, format_per_column
from courtcast.schema import STATS

WRITE_GAMES_CSV_SQL = f"""
WITH {GAMES_CTE}
SELECT row_index, game_id,
    [{format_per_column("{0}", STATS)}] AS stats, [{format_per_column("{0}_max", STATS)}] AS stats_max, team, total, home,
    [{format_per_column("{0}_opp", STATS)}] AS stats_opp, [{format_per_column("{0}_max_opp", STATS)}] AS stats_max_opp,
    team_opp, total_opp, home_opp, season, game_date, won
FROM labelled
"""

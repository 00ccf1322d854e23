"""DuckDB reference query used to test the time series fold assignment."""

from courtcast.plans.archive_sql import GAMES_CTE

TIME_SERIES_FOLDS_SQL = f"""
WITH {GAMES_CTE}, sized AS (
    SELECT *, count(*) OVER () AS n, count(*) OVER () // 4 AS t FROM labelled
), folded AS (
    SELECT *, unnest([0, 1, 2]) AS fold FROM sized WHERE t > 0
)
SELECT fold, game_id, team, row_index, if(row_index < n - (3 - fold) * t, 'train', 'test') AS role
FROM folded WHERE row_index < n - (2 - fold) * t
"""

"""DuckDB reference queries for backtests expressible in SQL. Tests compare them with the jobs."""

from courtcast.plans.archive_sql import GAMES_CTE
from courtcast.plans.form_sql import NEXT_MATCHUPS_SQL

BACKTEST_SEASONS_SQL = f"""
WITH {GAMES_CTE}, seasons AS (
    SELECT season, (row_number() OVER (ORDER BY season) - 1)::INT AS season_idx,
        count(*) AS test_rows, min(game_date) AS test_first_date
    FROM games GROUP BY season
)
SELECT step, season, season_idx,
    (SELECT count(*) FROM games g WHERE g.season < s.season) AS train_rows, test_rows,
    (SELECT max(game_date) FROM games g WHERE g.season < s.season) AS train_last_date,
    test_first_date
FROM (SELECT *, unnest([1, 2]) AS step FROM seasons) s
WHERE season_idx >= 2 AND mod(season_idx - 2, step) = 0
"""

# With a single feature, the ridge coefficient reduces to a ratio of sums.
MATCHUP_VS_HOME_BASELINE_SQL = f"""
WITH pairs AS (
    SELECT season, home_next, target, total_10_x - total_10_y AS x, 2 * target - 1 AS y
    FROM ({NEXT_MATCHUPS_SQL})
), sums AS (
    SELECT season, sum(count(*)) OVER past AS n, sum(sum(x)) OVER past AS sx,
        sum(sum(y)) OVER past AS sy, sum(sum(x * x)) OVER past AS sxx,
        sum(sum(x * y)) OVER past AS sxy
    FROM pairs GROUP BY season
    WINDOW past AS (ORDER BY season ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER past >= 2
), models AS (
    SELECT season, (sxy - sx * sy / n) / (sxx - sx * sx / n + 1) AS w, (sy - w * sx) / n AS b
    FROM sums
)
SELECT season, count(*) AS n_rows, count(*) FILTER ((w * x + b > 0)::INT = target) AS model_hits,
    count(*) FILTER ((home_next = 1)::INT = target) AS home_hits
FROM pairs JOIN models USING (season) GROUP BY season
"""

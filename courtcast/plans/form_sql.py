"""DuckDB reference queries used to test the rolling form and matchup jobs."""

from courtcast.plans.archive_sql import (
    GAMES_CTE,
    PRUNED_AND_SCALED_EXPR,
    format_per_column,
)

ROLLING_WINDOW_CLAUSE = "last_ten AS (PARTITION BY team, season ORDER BY game_date, game_id ROWS 9 PRECEDING)"
ROLLING_MEAN_EXPR = "if(count({0}) OVER last_ten = 10, avg({0}) OVER last_ten, NULL)"

_FORM_CTE = f"""{GAMES_CTE}, form AS (
    SELECT *, {ROLLING_MEAN_EXPR.format("total")} AS total_10, count(*) OVER last_ten = 10 AS is_warm
    FROM labelled WINDOW {ROLLING_WINDOW_CLAUSE}
)"""


def _fixtures_cte(source: str) -> str:
    return f"""fixtures AS (
    SELECT *, lead(game_id) OVER career AS game_next, lead(home) OVER career AS home_next,
        lead(team_opp) OVER career AS team_opp_next, lead(game_date) OVER career AS date_next
    FROM {source} WINDOW career AS (PARTITION BY team ORDER BY game_date, game_id)
)"""


_MATCHUP_JOIN_CONDITION = "x.game_next = y.game_next AND x.date_next = y.date_next AND x.team = y.team_opp_next"
_SCORING_MATCHUPS_SELECT = f"""
SELECT x.game_id, x.team, y.team AS team_y, x.season, x.game_date, x.game_next, x.date_next,
    x.home_next, x.total_10 AS total_10_x, y.total_10 AS total_10_y, x.target
FROM fixtures x JOIN fixtures y ON {_MATCHUP_JOIN_CONDITION}
WHERE x.total_10 IS NOT NULL AND y.total_10 IS NOT NULL
"""

ROLLING_FORM_SQL = f"""
WITH {GAMES_CTE}
SELECT game_id, team, season, game_date, [{format_per_column(ROLLING_MEAN_EXPR)}] AS form_10
FROM games WINDOW {ROLLING_WINDOW_CLAUSE}
"""

NEXT_FIXTURE_SQL = f"""
WITH {_FORM_CTE}, {_fixtures_cte("form WHERE is_warm")}
SELECT game_id, team, season, game_date, game_next, home_next, team_opp_next, date_next
FROM fixtures
"""

NEXT_MATCHUPS_SQL = f"WITH {_FORM_CTE}, {_fixtures_cte('form WHERE total_10 IS NOT NULL')} {_SCORING_MATCHUPS_SELECT}"

MATCHUPS_LEAK_FREE_SQL = (
    f"WITH {_FORM_CTE}, {_fixtures_cte('form')} {_SCORING_MATCHUPS_SELECT}"
)

MATCHUP_FEATURE_TABLE_SQL = f"""
WITH {GAMES_CTE}, scaled_games AS (
    SELECT * REPLACE ({format_per_column(PRUNED_AND_SCALED_EXPR + " AS {0}")}) FROM labelled
), form AS (
    SELECT *, [{format_per_column("{0}")}] AS scaled, [{format_per_column("avg({0}) OVER last_ten")}] AS form_10,
        avg(season) OVER last_ten AS season_10
    FROM scaled_games WINDOW {ROLLING_WINDOW_CLAUSE} QUALIFY count(*) OVER last_ten = 10
), {_fixtures_cte("form")}
SELECT x.game_id, x.team, y.team AS team_y, x.season, x.game_date, x.date_next, x.target, x.scaled,
    x.form_10 AS form_10_x, x.season_10 AS season_10_x, x.home_next,
    y.form_10 AS form_10_y, y.season_10 AS season_10_y
FROM fixtures x JOIN fixtures y ON {_MATCHUP_JOIN_CONDITION}
"""

MATCHUP_ATTRITION_SQL = f"""
WITH {_FORM_CTE}, {_fixtures_cte("form WHERE is_warm")}, fates AS (
    SELECT season, game_next != target_game AS is_apart, CASE
        WHEN game_next IS NULL THEN 'no_fixture'
        WHEN EXISTS (FROM fixtures y WHERE {_MATCHUP_JOIN_CONDITION}) THEN 'paired'
        ELSE 'no_partner' END AS fate
    FROM fixtures x
    UNION ALL SELECT season, NULL, 'warm_up' FROM form WHERE NOT is_warm
)
SELECT season, count(*) AS n_rows,
    {format_per_column("count(*) FILTER (fate = '{0}') AS {0}", "warm_up no_fixture no_partner paired".split())},
    count(*) FILTER (fate = 'paired' AND is_apart) AS label_apart
FROM fates GROUP BY season
"""

UPCOMING_MATCHUPS_SQL = f"""
WITH {_FORM_CTE}, daily AS (
    FROM form WHERE total_10 IS NOT NULL
    QUALIFY game_id = max(game_id) OVER (PARTITION BY team, game_date)
)
SELECT u.game_id, u.game_date, u.team_away, u.team_home,
    a.total_10 AS total_10_away, h.total_10 AS total_10_home,
    a.game_date AS form_date_away, h.game_date AS form_date_home
FROM (SELECT DISTINCT * FROM upcoming_games) u
ASOF LEFT JOIN daily a ON a.team = u.team_away AND a.game_date < u.game_date
ASOF LEFT JOIN daily h ON h.team = u.team_home AND h.game_date < u.game_date
"""

_SCORING_FORM_EXPRS = format_per_column(
    ROLLING_MEAN_EXPR + " AS {0}_10", ["total", "total_opp"]
)

REFRESH_ROLLING_FORM_SQL = f"""
WITH {GAMES_CTE}, old AS (
    SELECT game_id, team, {_SCORING_FORM_EXPRS} FROM games WHERE loaded_at < '2024-01-01'
    WINDOW {ROLLING_WINDOW_CLAUSE}
), new AS (
    SELECT game_id, team, season, {_SCORING_FORM_EXPRS} FROM games WINDOW {ROLLING_WINDOW_CLAUSE}
)
SELECT new.*, CASE
    WHEN old.game_id IS NULL THEN 'inserted'
    WHEN old.total_10 IS DISTINCT FROM new.total_10 THEN 'updated'
    WHEN old.total_opp_10 IS DISTINCT FROM new.total_opp_10 THEN 'updated'
    ELSE 'kept' END AS action
FROM new LEFT JOIN old ON new.game_id = old.game_id AND new.team = old.team
"""

ENTITY_ROLLING_MEANS_SQL = f"""
WITH known AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value) FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, date_trunc('week', ts)::DATE AS week_start, row_number() OVER (
        PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS LAST, value NULLS LAST
    ) AS seq_no
    FROM known
)
SELECT user_id, seq_no, event_id, week_start, {ROLLING_MEAN_EXPR.format("value")} AS value_10,
    lead(event_type) OVER (PARTITION BY user_id ORDER BY seq_no) AS next_event_type
FROM numbered WINDOW last_ten AS (PARTITION BY user_id, week_start ORDER BY seq_no ROWS 9 PRECEDING)
"""

"""DuckDB reference queries used to test the crawl jobs that do not parse HTML."""

SEASON_SEEDS_SQL = """
SELECT league, unnest(range(2016, 2025))::INT AS season,
    format('https://www.hoopfile.example/leagues/{}_{}_games.html', league, season) AS url
FROM leagues
"""

_PAGE_COUNT_AGGREGATES = """
    count(*) AS files, count(*) FILTER (is_page) AS n_pages,
    count(*) FILTER (is_page AND coalesce(html, '') = '') AS blank_pages,
    count(DISTINCT html) FILTER (is_page AND html != '') AS distinct_contents,
    coalesce(sum(length(html)) FILTER (is_page), 0)::BIGINT AS total_chars,
    coalesce(max(length(html)) FILTER (is_page), 0) AS max_chars
"""

PAGE_STORE_CENSUS_SQL = f"""
SELECT 'standings' AS folder, {_PAGE_COUNT_AGGREGATES}
FROM (SELECT html, contains(file_name, '.html') AS is_page FROM schedule_pages)
UNION ALL
SELECT 'scores', {_PAGE_COUNT_AGGREGATES}
FROM (SELECT html, ends_with(file_name, 'html') AS is_page FROM box_pages)
"""

"""Naive reference implementations of the box-score jobs, processing one page at a time."""

from tests.naive import dom
from tests.naive.crawl import (
    extract_game_urls,
    file_name_from_url,
    read_stored_pages,
    new_urls_by_name,
)
from tests.naive.values import (
    STATS,
    at,
    parse_file_date,
    parse_integer,
    number,
    stat_name,
)

STAT_TABLE_KINDS = ("basic", "advanced")


def box_pages(data_dir):
    return [
        (n, html)
        for n, html in read_stored_pages(data_dir, "box_pages").items()
        if n.endswith("html")
    ]


def get_line_score_rows(html):
    return dom.grids(html).get("line_score", ([], []))[1]


def get_stat_table(html, team, kind):
    return dom.grids(html).get(f"box-{team}-game-{kind}")


def parse_season(html):
    link = at(dom.hrefs(dom.inner_html(html, "#bottom_nav_container")), 1)
    token = file_name_from_url(link or "").partition("_")[0]
    return (
        int(token) if token.isascii() and token.isdigit() and len(token) < 10 else None
    )


def get_reject_reason(name, html):
    teams = [at(cells, 0) for cells in get_line_score_rows(html)]
    checks = {
        "empty": html,
        "bad_date": parse_file_date(name),
        "no_line_score": "line_score" in dom.grids(html),
        "bad_teams": len(teams) == len(set(teams) - {None}) == 2,
        "no_stat_table": all(
            get_stat_table(html, team, kind)
            for team in teams
            for kind in STAT_TABLE_KINDS
        ),
        "no_season": parse_season(html) is not None,
    }
    return next((reason for reason, passed in checks.items() if not passed), None)


def team_total_and_player_max(html, team, stat):
    for header, rows in (get_stat_table(html, team, kind) for kind in STAT_TABLE_KINDS):
        if column_indices := [
            i for i, text in enumerate(header) if i and stat_name(text) == stat
        ]:
            section_values = (
                [number(at(row, i)) for row in section for i in column_indices]
                for section in (rows[-1:], rows[:-1])
            )
            return [
                max((v for v in values if v is not None), default=None)
                for values in section_values
            ]
    return None, None


def game_rows(name, html):
    if get_reject_reason(name, html):
        return
    team_rows = []
    for home, cells in enumerate(get_line_score_rows(html)):
        totals, player_maxes = map(
            list,
            zip(*(team_total_and_player_max(html, cells[0], stat) for stat in STATS)),
        )
        total = parse_integer(cells[-1])
        team_rows.append(
            dict(
                stats=totals,
                stats_max=player_maxes,
                team=cells[0],
                total=total,
                home=home,
            )
        )
    metadata = {
        "file_name": name,
        "season": parse_season(html),
        "game_date": parse_file_date(name),
    }
    for team, opponent in (team_rows, team_rows[::-1]):
        won = (
            None not in (team["total"], opponent["total"])
            and team["total"] > opponent["total"]
        )
        yield metadata | team | {
            f"{key}_opp": value for key, value in opponent.items()
        } | {"won": won}


def parse_games(data_dir):
    return [row for page in box_pages(data_dir) for row in game_rows(*page)]


def page_rejects(data_dir):
    return [
        (page[0], reason)
        for page in box_pages(data_dir)
        if (reason := get_reject_reason(*page))
    ]


def strip_header_rows(data_dir):
    return [(name, *dom.strip_decoration(html)) for name, html in box_pages(data_dir)]


def page_season_dates(data_dir):
    return [
        (name, parse_season(html), parse_file_date(name))
        for name, html in box_pages(data_dir)
    ]


def extract_table_cells(data_dir):
    for name, html in box_pages(data_dir):
        for table_id, (header, rows) in dom.grids(html).items():
            for r, cells in enumerate(rows):
                for c, text in enumerate(cells):
                    yield name, table_id, r, c, at(header, c), text, r == len(rows) - 1


def page_line_scores(data_dir):
    for name, html in box_pages(data_dir):
        for r, cells in enumerate(get_line_score_rows(html)):
            yield name, r, at(cells, 0), parse_integer(at(cells, -1)), len(cells[1:-1])


def page_player_stats(data_dir):
    for name, html in box_pages(data_dir):
        _, body = dom.grids(html, with_footer=False).get("line_score", ([], []))
        for team, kind in {
            (at(cells, 0), kind) for cells in body for kind in STAT_TABLE_KINDS
        }:
            header, rows = get_stat_table(html, team, kind) or ([], [])
            for r, cells in enumerate(rows):
                for c in range(1, len(cells)):
                    stat = stat_name(at(header, c)), number(cells[c])
                    yield name, team, kind, r, c, cells[0], *stat, r == len(rows) - 1


def infer_stat_list(data_dir):
    stats_by_page = {}
    for name, html in box_pages(data_dir):
        tables = [
            get_stat_table(html, at(at(get_line_score_rows(html), 0) or [], 0), kind)
            for kind in STAT_TABLE_KINDS
        ]
        if all(tables):
            names = [stat_name(text) for header, _ in tables for text in header[1:]]
            names += [f"{stat}_max" for stat in names]
            stats_by_page[name] = [
                stat for stat in dict.fromkeys(names) if "bpm" not in stat
            ]
    for i, stat in enumerate(
        stats_by_page[min(stats_by_page)] if stats_by_page else []
    ):
        n_pages_with_stat = sum(stat in names for names in stats_by_page.values())
        yield i, stat, min(stats_by_page), n_pages_with_stat, len(
            stats_by_page
        ) - n_pages_with_stat


def crawl_status(schedule_pages, box_pages):
    """Yield the crawl status of each linked or stored box-score file, given rows of both page tables."""
    urls = new_urls_by_name(
        extract_game_urls({name: html for name, _, html in schedule_pages}), {}
    )
    files = {name: html for name, _, html in box_pages if html}
    for name in {*urls, *files}:
        status = "to_fetch" if name not in files else "ignored"
        if name in files and name.endswith("html"):
            status = get_reject_reason(name, files[name]) or "parsed"
        home_row = list(game_rows(name, files[name]))[1] if status == "parsed" else {}
        yield {
            "file_name": name,
            "url": min(urls.get(name, [None])),
            "status": status,
            **{column: home_row.get(column) for column in ("season", "game_date")},
            **{f"{column}_home": home_row.get(column) for column in ("team", "total")},
            **{
                f"{column}_away": home_row.get(f"{column}_opp")
                for column in ("team", "total")
            },
        }

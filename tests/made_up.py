"""Small input tables that cover edge cases. All teams, pages and statistics are synthetic."""

import datetime
import random

from tests.naive.values import STATS
from tests.support import append_rows

FIXED_TIMESTAMP = datetime.datetime(2024, 7, 1, 12)
WWW = "https://www.hoopfile.example"
BARE = "https://hoopfile.example"
SIDE_STATS = [*STATS, *(f"{stat}_max" for stat in STATS)]
OTHER_SCHEMAS = {
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
    "pages": "page_id bigint, url string, html string",
}


def make_game_rows(game_id, game_date, season, away, home, rng=None):
    """Build one row per team for a game. ``away`` and ``home`` are ``(team, total)`` tuples."""
    rng = rng or random.Random(game_id)
    team_rows = [
        {stat: round(rng.uniform(-5, 50), 2) for stat in SIDE_STATS}
        | {"pts": float(total or 0), "usg_pct": 100.0, "plus_minus": None}
        | {"team": team, "total": total, "home": is_home}
        for is_home, (team, total) in enumerate([away, home])
    ]
    loaded_at = datetime.datetime(rng.choice([2023, 2023, 2024]), 1, 1)
    game_fields = {
        "game_id": game_id,
        "season": season,
        "game_date": game_date,
        "loaded_at": loaded_at,
    }
    return [
        game_fields
        | team_row
        | {f"{name}_opp": value for name, value in opponent_row.items()}
        | {
            "won": None not in (away[1], home[1])
            and team_row["total"] > opponent_row["total"]
        }
        for team_row, opponent_row in (team_rows, team_rows[::-1])
    ]


def make_team_history(team, results, season=2020, first_id=0):
    """Build one game per day for ``team`` with totals 1, 2, 3, ..., omitting opponent rows."""
    start_date = datetime.date(season, 1, 1)
    return [
        make_game_rows(
            first_id + i,
            start_date + datetime.timedelta(i),
            season,
            (team, i + 1),
            ("OTHER", 0),
        )[0]
        | {"won": result == "W"}
        for i, result in enumerate(results)
    ]


def team_games():
    """Build a skewed game history where GUEST has a third of the rows and many games per day.

    Includes duplicates, games with one or three teams, ties, nulls, NaN, team codes that differ only
    in case or whitespace, a missing season, and games whose season does not match their date.
    """
    rng = random.Random(7)
    strength = {"AAA": 12, "aaa": -9, ' B,"B ': 4, "ÇÇ": 0, "GUEST": -3}
    game_ids = rng.sample(range(10_000), 420)
    rows = []
    for game_id in game_ids:
        season = rng.choice([2016, 2017, 2019, 2020, 2021])
        game_date = datetime.date(season, 1, 1) + datetime.timedelta(rng.randrange(25))
        home, away = rng.sample(list(strength)[:-1], 2)
        away = "GUEST" if rng.random() < 0.7 else away
        team_totals = [
            (team, 100 + strength[team] + rng.randrange(-9, 10))
            for team in (away, home)
        ]
        rows += make_game_rows(
            game_id,
            game_date,
            2017 if rng.random() < 0.03 else season,
            *team_totals,
            rng,
        )
    rows += make_game_rows(
        -1, datetime.date(2016, 1, 3), 2016, ("GONE", None), ("AAA", 90)
    )
    rows += make_game_rows(
        -2, datetime.date(2021, 1, 20), 2021, ("NEW", 90), ("AAA", 90)
    )
    rows[3]["ft_pct"] = rows[2]["ft_pct_opp"] = rows[40]["ts_pct"] = float("nan")
    rows[5]["blk"], rows[4]["blk_opp"] = None, float("nan")
    rows[6]["fg"] += 1
    rows[8]["won"] = not rows[8]["won"]
    rows[10]["game_date"] += datetime.timedelta(1)
    next(row for row in rows if row["season"] == 2021)["stl"] = None
    rows.append(rows[12] | {"team": "THIRD"})
    del rows[20], rows[30]
    rows += rng.sample(rows, 40) + [rows[50]] * 60
    rng.shuffle(rows)
    return rows


def stat_table_html(team, kind, header, players, totals):
    def render_row(cells):
        return "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"

    return (
        f'<table id="box-{team}-game-{kind}"><thead><tr class="over_header"><th colspan="9">Box'
        f"</th></tr>{render_row(['Starters', *header])}</thead><tbody>{''.join(map(render_row, players))}</tbody>"
        f"<tfoot>{render_row(['Team Totals', *totals])}</tfoot></table>\n"
    )


def box_score_html(away="AAA", home="BBB", totals=(22, 25), season=2016):
    """Render a box score page. The stat table values are the same regardless of the teams."""
    line_score_rows = "".join(
        f'<tr><th><a href="/teams/{team}">{team}</a></th>'
        f"<td>20</td><td>2</td><td><b>{total}</b></td></tr>"
        for team, total in zip((away, home), totals)
    )
    basic_header = ["MP", "PTS", "+/-"]
    advanced_header = ["MP", "TS%", "BPM"]
    players = [["a1", "30:00", 14, "+2"], ["a2", "18:00", 8, -5]]
    return (
        '<table id="line_score"><thead><tr><th></th><th>1</th><th>OT</th><th>T</th></tr></thead>'
        f"<tbody>{line_score_rows}</tbody></table>\n"
        + stat_table_html(away, "basic", basic_header, players, [48, 22, ""])
        + stat_table_html(
            away,
            "advanced",
            advanced_header,
            [["a1", "30:00", ".600", 1.5]],
            [47, ".520", ""],
        )
        + stat_table_html(
            home, "basic", basic_header, [["b1", "48:00", 25, -3]], [48, 25, ""]
        )
        + stat_table_html(home, "advanced", advanced_header, [], [48, ".550", ""])
        + '<div id="bottom_nav_container"><a name="top">Top</a>'
        '<div><a href="/boxscores/">Scores</a></div>'
        f'<a href="/teams/{away}/{season}_games.html">Season</a></div>'
    )


def box_pages():
    page = box_score_html()
    inner_table = (
        '<table id="inner"><tr class="thead"><td>x</td></tr><tr><td>1<td>4</tr></table>'
    )
    ignored_markup = f"<!-- {box_score_html('X', 'Y')} --><script>'{box_score_html('X', 'Z')}'</script>"
    uppercase_markup = page.replace("<table id=", "<TABLE data-id=x ID = ").replace(
        "td>", "TD>"
    )
    pages = {
        "201510270BBB.html": page,
        "201510270BBB (1).html": page,
        "201510280BBB.xhtml": page.replace("</td>", "")
        .replace("</tr>", "")
        .replace('"', "'"),
        "201510290BBB.html": uppercase_markup,
        "201510300BBB.html": ignored_markup + page,
        "201510310BBB.html": page + box_score_html(totals=(1, 0), season=1999),
        "201511010BBB.html": f'<table id="layout"><tr><td>{page}</td></tr></table>',
        "201511020BBB.html": page.replace("<td>14</td>", f"<td>{inner_table}</td>"),
        "201511030BBB.html": page.replace(
            "<td>18:00</td><td>8</td>", "<td colspan=2>1,234</td>"
        ),
        "201511040BBB.html": page.replace("+/-", "pts").replace(
            "a1", "&nbsp;O&#39;Mu&ntilde;o "
        ),
        "201511050BBB.html": box_score_html(totals=(7, 7)),
        "201511060BBB.html": box_score_html(totals=("", "1,001")),
        "201511070A&B.html": box_score_html(home="A&amp;B"),
        "201602300BBB.html": page,
        "saved-201510270BBB.html": page,
        "201511080BBB.html": None,
        "201511090BBB.html": "",
        "201511100BBB.html": "<h1>Too many requests</h1>",
        "201511110BBB.html": f'<div id="line_score"></div>{page}',
        "201511120AAA.html": box_score_html(home="AAA"),
        "201511130BBB.html": page.replace(
            "<tbody>", "<tbody><tr><td>CCC</td><td>3</td></tr>", 1
        ),
        "201511140BBB.html": page[: page.index("<td>18:00")],
        "201511150BBB.html": box_score_html(season="current"),
        "201511160BBB.HTML": page,
        "201511170BBB.html.tmp": page,
    }
    return [(name, FIXED_TIMESTAMP, html) for name, html in pages.items()]


def anchors_html(*links):
    return "".join(f'<a href="{link}">link</a>' for link in links)


def schedule_pages():
    game_links = [
        f"/boxscores/2015{day}0BBB.html"
        for day in ("1027", "1108", "1116", "1201", "1202")
    ]
    edge_case_markup = (
        "<A title='a > b' HREF=/old/boxscores/201512010BBB.html><a data-href='/boxscores/x.html'>"
        "<abbr href='/boxscores/y.html'><!-- <a href='/boxscores/z.html'> --><a href=''>"
        "<a href='/boxscores/q.html?a=1&amp;b=2'>"
    )
    pages = {
        "L1_2016_games-october.html": anchors_html(
            *game_links, game_links[3], "/BOXSCORES/k.html"
        )
        + edge_case_markup,
        "L1_2017_games-may.html.tmp": anchors_html(game_links[4]),
        "L1_2016_games-june.html": None,
        "L2_2016_games-june.html": "",
        "L2_2016_games-july.HTML": anchors_html("/boxscores/unread.html"),
        "notes.html": anchors_html("/boxscores/201512030BBB.html"),
    }
    return [(name, FIXED_TIMESTAMP, html) for name, html in pages.items()]


def page_fetches():
    def render_page(content):
        return f"<script>'<div id=\"content\">'</script><div id=content>{content}</div><p>footer"

    def render_schedule(*game_links):
        return render_page(f"<div id='all_schedule'>{anchors_html(*game_links)}</div>")

    month_links = [
        f"/leagues/L1_2016_games-{month}.html" for month in ("june", "march", "april")
    ]
    menu = render_page(
        f'<p class="filters"></p><div class="a filter"><div>{anchors_html(*month_links)}</div></div>'
    )
    attempts = [
        (f"{WWW}/leagues/L1_2016_games.html", "#content .filter", 0, None),
        (
            f"{WWW}/leagues/L1_2016_games.html",
            "#content .filter",
            2,
            menu.replace("march", "late"),
        ),
        (f"{WWW}/leagues/L1_2016_games.html", "#content .filter", 1, menu),
        (
            f"{WWW}/leagues/L1_2015_games.html",
            "#content .filter",
            1,
            menu.replace("2016", "2015"),
        ),
        (
            f"{WWW}/leagues/L2_2016_games.html",
            "#content .filter",
            1,
            render_page("No such season"),
        ),
        (
            BARE + month_links[0],
            "#all_schedule",
            3,
            render_schedule("/boxscores/201606010BBB.html"),
        ),
        (
            BARE + month_links[1],
            "#all_schedule",
            3,
            render_schedule("/boxscores/201603010BBB.html"),
        ),
        (BARE + month_links[2], "#all_schedule", 3, None),
        (
            f"{WWW}/boxscores/201603010BBB.html",
            "#content",
            5,
            render_page(box_score_html() + "🏀"),
        ),
        (
            f"{WWW}/boxscores/201603010BBB.html",
            "#content",
            5,
            render_page("same second"),
        ),
        (
            f"{BARE}/boxscores/201603010BBB.html",
            "#content",
            4,
            render_page("other host"),
        ),
        (
            f"{WWW}/boxscores/201606010BBB.html",
            "#content",
            5,
            render_page("not linked"),
        ),
        (
            f"{WWW}/boxscores/201511080BBB.html",
            "#content",
            5,
            render_page("stored, though blank"),
        ),
        (
            f"{WWW}/old/boxscores/201512010BBB.html",
            "#content",
            5,
            render_page("not the smallest address"),
        ),
        (f"{WWW}/boxscores/201512020BBB.html", "#content", 5, render_page("")),
        (
            f"{WWW}/boxscores/201512030BBB.html",
            "#content",
            5,
            "<div id=content> never closed",
        ),
    ]
    rows = [
        (
            fetch_id,
            url,
            selector,
            1,
            FIXED_TIMESTAMP + datetime.timedelta(minutes=minute),
            html,
        )
        for fetch_id, (url, selector, minute, html) in enumerate(attempts)
    ]
    return rows + rows[::3]


def stat_cells():
    def make_cells(game_id, team, kind, header, *rows):
        return [
            (game_id, team, kind, 2 * r, None if r else "Ünö", c, stat, cell)
            for r, row in enumerate(rows)
            for c, (stat, cell) in enumerate(zip(header, row), start=1)
        ]

    cells = []
    for game_id in range(1, 9):
        players = [["34:12", " 12 ", "-3", "NaN"], ["1d", "1,000", "-7", ".5"]]
        totals = ["240", "1012", "", "5e-1"]
        cells += make_cells(
            game_id, "AAA", "basic", ["MP", "PTS", "+/-", "FG%"], *players, totals
        )
        cells += make_cells(
            game_id,
            "AAA",
            "advanced",
            ["MP", "ORtg", "BPM"],
            ["9", "+99", "1"],
            ["239", "101."],
        )
        cells += make_cells(
            game_id,
            "bbb",
            "basic",
            ["pts", "PTS", "EFF"],
            ["4", "5", "1"],
            ["9", "8", None],
        )
        if game_id != 2:
            cells += make_cells(
                game_id, "bbb", "advanced", ["mp", "TS%"], ["238", "−1"]
            )
    cells += make_cells(9, "CCC", "basic", ["EFF"], ["1"])
    # Add long tables with missing rows, negative row numbers and columns of unequal length.
    rng = random.Random(5)
    for team_index in range(60):
        for stat in ("PTS", "AST"):
            row_numbers = rng.sample(range(-20, team_index), rng.randint(1, 20))
            cells += [
                (9, f"T{team_index}", "basic", r, "x", 1, stat, str(rng.randrange(99)))
                for r in row_numbers
            ]
    return cells + cells[::5]


def score_lines():
    lines_by_game = {
        1: [[" AAA ", "1", " 1,012 "], ["bbb", "9"]],
        2: [["AAA", "7"], ["bbb", "7"]],
        3: [["bbb", "Forfeit"], ["AAA", None]],
        4: [["AAA", "1"], ["AAA", "2"]],
        5: [["AAA", "1"], ["bbb", "2"], ["CCC", "3"]],
        6: [None, []],
        7: [["AAA", "1"], ["bbb", "2"]],
        8: [["AAA", "1"], ["bbb", "2"]],
        10: [["AAA", "1"]],
        11: [[" ", "1"], ["bbb", "2"]],
    }
    rows = [
        (game_id, i, cells)
        for game_id, lines in lines_by_game.items()
        for i, cells in enumerate(lines)
    ]
    return rows + rows[:3]


def game_sheets():
    links = [None, "/boxscores/", "https://old_site.example/teams/AAA/2016_games.html"]
    valid_rows = [(game_id, "201510270bbb.html", links) for game_id in (1, 2, 3, 4)]
    return [
        *valid_rows,
        (5, "x", None),
        (6, "", []),
        (7, "201502290bbb.html", ["/", "2017"]),
    ]


def game_exports():
    header = (
        ",mp,mp,FG%,+/-_max_opp,extra,Team,Total,Home,"
        "index_opp,Team_opp,Total_opp,Home_opp,season,date,won"
    )
    line_template = "0,240,239,.5,-3,x,{},{},0,1,AAA,90,1,2021,2021-01-20,False"
    lines = [
        line_template.format("NEW", 88),
        "",
        line_template.format("NEW", 89),
        line_template.format('"Q,""Q"', "9.5").replace(".5,-3", "NaN,1d"),
        line_template.format("", 1),
        line_template.format("BAD", 1).replace("01-20", "02-30"),
        line_template.format("BAD", 1).replace("False", "false"),
        line_template.format("BAD", 1).replace("2021,", "20x1,"),
        line_template.format("BAD", 1)[:30],
        header,
    ]
    reordered_template = (
        "won,date,season,Home_opp,Home,Team_opp,Team\nTrue,2021-01-20,2021,1,0,AAA,{}"
    )
    earlier_timestamp = FIXED_TIMESTAMP - datetime.timedelta(days=1)
    return [
        ("b.csv", FIXED_TIMESTAMP, "\r\n".join([header, *lines, ""])),
        ("a.csv", FIXED_TIMESTAMP, reordered_template.format("NEW")),
        ("c.csv", earlier_timestamp, reordered_template.format("NEW")),
        (
            "d.csv",
            earlier_timestamp,
            reordered_template.format("new") + "\nFalse,2021-01-21,2021,1,0,AAA,new\r",
        ),
        ("header.csv", FIXED_TIMESTAMP, header),
        ("empty.csv", FIXED_TIMESTAMP, ""),
        ("null.csv", FIXED_TIMESTAMP, None),
    ]


def upcoming_games():
    game_dates = [
        datetime.date(2016, 1, 1),
        datetime.date(2019, 1, 20),
        datetime.date(2030, 1, 1),
        None,
    ]
    matchups = [("GUEST", "AAA"), ("aaa", "ÇÇ"), (None, "AAA"), ("AAA", "NEW")]
    rows = [
        (4 * i + j, game_date, *teams)
        for i, game_date in enumerate(game_dates)
        for j, teams in enumerate(matchups)
    ]
    return rows + rows[4:7]


def events():
    rng = random.Random(3)
    timestamps = [
        FIXED_TIMESTAMP + datetime.timedelta(days=day, microseconds=day)
        for day in range(9)
    ]
    rows = [
        (
            rng.randrange(20),
            rng.choice([None, *timestamps]),
            rng.choice([1, 1, 1, 2, None]),
            rng.choice(["view", "buy", None]),
            rng.choices([rng.random(), None, float("nan")], [30, 1, 1])[0],
        )
        for _ in range(300)
    ]
    return rows + [(5, FIXED_TIMESTAMP, 1, "view", 0.25)] * 100


def pages():
    nav = f"<NAV><nav>{anchors_html('/a/b', 'plain')}</nav>{anchors_html('/x?y&amp;z')}</NAV>"
    nav += anchors_html("/outside")
    urls = [
        "HTTPS://Site.example:8/x?y",
        "http://site.example#top",
        "http://site.example",
        "bare",
        None,
    ]
    return [
        *((i, url, nav) for i, url in enumerate(urls)),
        (8, urls[0], None),
        (9, urls[0], "<navy>"),
    ]


def write_tables(data_dir):
    """Write all synthetic tables to ``data_dir`` and return its path."""
    append_rows(data_dir, "leagues", [("L1", "First"), ("L2", None)])
    for table_factory in (
        team_games,
        box_pages,
        schedule_pages,
        page_fetches,
        stat_cells,
        score_lines,
        game_sheets,
        game_exports,
        upcoming_games,
        events,
        pages,
    ):
        append_rows(
            data_dir,
            table_factory.__name__,
            table_factory(),
            OTHER_SCHEMAS.get(table_factory.__name__),
        )
    return str(data_dir)

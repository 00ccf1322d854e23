"""Reference implementations of the crawl jobs that process one page at a time."""

import re
from collections import defaultdict

from tests.naive import dom
from tests.support import read_rows

WWW = "https://www.hoopfile.example"
BARE = "https://hoopfile.example"


def file_name_from_url(url):
    return url.rpartition("/")[2]


def is_box_score_link(href):
    return "boxscore" in href and ".html" in href


def read_stored_pages(data_dir, table):
    return {row["file_name"]: row["html"] for row in read_rows(data_dir, table)}


def read_distinct_fetches(data_dir):
    """Return deduplicated fetches, oldest first, with the selected inner HTML as ``content``."""
    fetches_by_id = {
        row["fetch_id"]: row for row in read_rows(data_dir, "page_fetches")
    }
    sorted_fetches = sorted(
        fetches_by_id.values(), key=lambda row: (row["fetched_at"], row["fetch_id"])
    )
    return [
        row | {"content": dom.inner_html(row["html"], row["selector"])}
        for row in sorted_fetches
    ]


def first_valid_fetch_by_url(data_dir):
    return {
        row["url"]: row
        for row in reversed(read_distinct_fetches(data_dir))
        if row["content"]
    }


def new_urls_by_name(urls, stored_names):
    urls_by_name = defaultdict(list)
    for url in urls:
        if file_name_from_url(url) not in stored_names:
            urls_by_name[file_name_from_url(url)].append(url)
    return urls_by_name


def extract_game_urls(schedules):
    pages = (html for name, html in schedules.items() if ".html" in name)
    return [
        WWW + href
        for html in pages
        for href in dom.hrefs(html)
        if is_box_score_link(href)
    ]


def schedule_frontier(data_dir):
    leagues = [row["league"] for row in read_rows(data_dir, "leagues")]
    fetches = first_valid_fetch_by_url(data_dir)
    seed_urls = [
        f"{WWW}/leagues/{code}_{year}_games.html"
        for code in leagues
        for year in range(2016, 2025)
    ]
    menus = [fetches[url]["content"] for url in seed_urls if url in fetches]
    urls = [BARE + href for menu in menus for href in dom.hrefs(menu)]
    return [
        (name, min(candidates))
        for name, candidates in new_urls_by_name(
            urls, read_stored_pages(data_dir, "schedule_pages")
        ).items()
    ]


def game_frontier(data_dir):
    urls_by_name = new_urls_by_name(
        extract_game_urls(read_stored_pages(data_dir, "schedule_pages")),
        read_stored_pages(data_dir, "box_pages"),
    )
    return [(name, min(urls), len(urls)) for name, urls in urls_by_name.items()]


def collect_pages(data_dir):
    fetches = first_valid_fetch_by_url(data_dir)

    def build_page_rows(folder, urls):
        return [
            fetches[url]
            | {
                "folder": folder,
                "file_name": file_name_from_url(url),
                "n_chars": len(fetches[url]["content"]),
            }
            for url in urls
            if url in fetches
        ]

    new_schedules = build_page_rows(
        "standings", [url for _, url in schedule_frontier(data_dir)]
    )
    schedules = read_stored_pages(data_dir, "schedule_pages") | {
        r["file_name"]: r["content"] for r in new_schedules
    }
    game_urls = new_urls_by_name(
        extract_game_urls(schedules), read_stored_pages(data_dir, "box_pages")
    )
    return new_schedules + build_page_rows("scores", map(min, game_urls.values()))


def store_pages(data_dir):
    store = {
        (folder, name): (None, None if html is None else len(html))
        for folder, table in [("standings", "schedule_pages"), ("scores", "box_pages")]
        for name, html in read_stored_pages(data_dir, table).items()
    }
    for row in read_distinct_fetches(data_dir):
        folder = {"#all_schedule": "standings", "#content": "scores"}.get(
            row["selector"]
        )
        if folder and row["content"]:
            store.setdefault(
                (folder, file_name_from_url(row["url"])),
                (row["fetch_id"], len(row["content"])),
            )
    return [key + value for key, value in store.items()]


def extract_fragments(data_dir):
    return [
        row | {"fragment": row["content"]} for row in read_distinct_fetches(data_dir)
    ]


def extract_links(data_dir):
    return [
        (
            name,
            i,
            href,
            WWW + href,
            file_name_from_url(WWW + href),
            is_box_score_link(href),
        )
        for name, html in read_stored_pages(data_dir, "schedule_pages").items()
        for i, href in enumerate(dom.hrefs(html))
    ]


def fetch_retry_queue(data_dir):
    attempts_by_url = defaultdict(list)
    for row in read_distinct_fetches(data_dir):
        attempts_by_url[row["url"]].append(row)
    for url, attempts in attempts_by_url.items():
        if not any(row["content"] for row in attempts):
            last_attempt = attempts[-1]
            reason = "no_element" if last_attempt["content"] is None else "empty"
            timeouts = [row["html"] is None for row in attempts]
            reason = "timeout" if timeouts[-1] else reason
            yield url, len(attempts), sum(timeouts), last_attempt["fetch_id"], reason


def games_by_schedule(data_dir):
    """Yield ``(league, season, game file names)`` for each schedule with a parseable file name."""
    for name, html in read_stored_pages(data_dir, "schedule_pages").items():
        parts = name.split("_")
        if ".html" in name and len(parts) > 2 and re.fullmatch("[0-9]{4}", parts[1]):
            yield parts[0], parts[1], [
                file_name_from_url(href)
                for href in dom.hrefs(html)
                if is_box_score_link(href)
            ]


def crawl_coverage(data_dir):
    pages = read_stored_pages(data_dir, "box_pages")
    groups = defaultdict(list)
    for league, season, games in games_by_schedule(data_dir):
        groups[league, int(season)].append(games)
    for key, schedules in groups.items():
        linked_names = set().union(*schedules)
        stored_pages = [pages[name] for name in linked_names if name in pages]
        coverage = len(stored_pages) / len(linked_names) if linked_names else None
        yield *key, len(schedules), len(linked_names), len(stored_pages), sum(
            not html for html in stored_pages
        ), coverage


def nav_links_any_site(data_dir):
    for page in read_rows(data_dir, "pages"):
        scheme, separator, rest = (page["url"] or "").partition("://")
        origin = scheme + separator + re.split("[/?#]", rest)[0]
        for i, href in enumerate(dom.hrefs(dom.inner_html(page["html"], "nav"))):
            yield page["page_id"], i, href, (
                origin + href if separator else None
            ), file_name_from_url(href)

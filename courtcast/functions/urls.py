"""Column expressions that derive page metadata from URLs and file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtcast.functions.text import extract_or_null, to_date


def absolute_url(host: Column | str, href: Column | str) -> Column:
    """Prefix a site-relative link with ``host``, which may be a column or a literal."""
    return F.concat(F.lit(host), href)


def origin(url: Column | str) -> Column:
    """Return the scheme and host of a URL, or null if it has no scheme."""
    return extract_or_null(url, r"(?s)\A(.*?://[^/?#]*)")


def last_segment(url: Column | str) -> Column:
    """Return the text after the last slash, which is used as the stored page's file name."""
    return F.substring_index(url, "/", -1)


def is_game_link(href: Column | str) -> Column:
    """Check whether a link points to a box score rather than a daily index or team page."""
    return F.contains(href, F.lit("boxscore")) & F.contains(href, F.lit(".html"))


def is_schedule_file(file_name: Column | str) -> Column:
    """Check whether a stored schedule file should be scanned for games."""
    return F.contains(file_name, F.lit(".html"))


def is_box_score_file(file_name: Column | str) -> Column:
    """Check whether a stored box-score file should be parsed."""
    return F.endswith(file_name, F.lit("html"))


def file_date(file_name: Column | str) -> Column:
    """Parse the game date from the ``yyyyMMdd`` prefix of a box-score file name."""
    digits = extract_or_null(file_name, r"\A([0-9]{8})")
    return to_date(F.regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3"))


def navigation_season(hrefs: Column | str) -> Column:
    """Parse the season from the second navigation link, which ends in ``{season}_games.html``."""
    season_href = F.get(F.array_compact(hrefs), 1)
    return extract_or_null(last_segment(season_href), r"\A([0-9]{1,9})(?:_|\z)").cast(
        "int"
    )

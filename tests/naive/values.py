"""Scalar string parsers for the naive reference implementations."""

import datetime
import re

STATS = (
    "mp fg fga fg_pct fg3 fg3a ft fta ft_pct trb ast stl blk tov pts plus_minus "
    "ts_pct usg_pct ortg drtg"
).split()


def _convert(text, allowed_chars, target_type):
    text = (text or "").strip().replace(",", "")
    try:
        return target_type(text) if set(text) <= set(allowed_chars) else None
    except ValueError:
        return None


def number(text):
    return _convert(text, "0123456789+-.eE", float)


def parse_integer(text):
    return _convert(text, "0123456789+-", int)


def parse_date(text, pattern=r"([0-9]{4})-([0-9]{2})-([0-9]{2})\Z"):
    match = re.match(pattern, text or "")
    try:
        return match and datetime.date(*map(int, match.groups()))
    except ValueError:
        return None


def parse_file_date(name):
    return parse_date(name, r"([0-9]{4})([0-9]{2})([0-9]{2})")


def stat_name(header):
    return header and header.lower().replace("%", "_pct").replace("+/-", "plus_minus")


def at(items, index):
    return items[index] if -len(items) <= index < len(items) else None

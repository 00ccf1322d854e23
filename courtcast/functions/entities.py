"""HTML5 decoding of character references such as ``&amp;`` and ``&#233;``."""

import html
from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtcast.functions.arrays import bind_once
from courtcast.functions.text import extract_or_null

_MAX_CODE_POINT = 0x10FFFF
_REPLACEMENT_CODE_POINT = 0xFFFD
# Code points that may be remapped or dropped: controls, Windows-1252 codes and noncharacters.
_SPECIAL_CODE_POINTS = [
    *range(0xA0),
    *range(0xFDD0, 0xFDF0),
    *(plane << 16 | low for plane in range(17) for low in (0xFFFE, 0xFFFF)),
]
# Legacy entity names don't require a trailing semicolon.
_LEGACY_ENTITY_NAMES = "|".join(
    sorted((name for name in html5 if ";" not in name), key=len, reverse=True)
)


def _serialize_lookup(mapping: dict[str, str]) -> str:
    """Serialize a lookup table to a string, far cheaper to plan and ship than a map literal."""
    return "".join(f" &{name} ={value}" for name, value in mapping.items())


# Lookups search from the end of the string, so the legacy names, which are most common, go last.
_NAMED_ENTITIES = _serialize_lookup(
    dict(sorted(html5.items(), key=lambda entry: entry[0].rstrip(";") in html5))
)
_NUMERIC_ENTITIES = _serialize_lookup(
    {
        str(n): meaning
        for n in _SPECIAL_CODE_POINTS
        if (meaning := html.unescape(f"&#{n};")) != chr(n)
    }
)


def decode_entities(text: Column, in_attribute: bool = False) -> Column:
    """Decode the character references in ``text``, leaving unknown ones unchanged.

    In an attribute, a name without a semicolon is not decoded when followed by ``=``, a letter or
    a digit, so query strings such as ``?a=1&copy=2`` are preserved.
    """
    name_boundary = "(?![=A-Za-z0-9])" if in_attribute else ""

    def decode_segment(segment: Column) -> Column:
        def try_decode(pattern: str, decoder: Callable[[Column], Column]) -> Column:
            def replace_entity(name: Column) -> Column:
                return F.concat(decoder(name), F.substr(segment, F.length(name) + 2))

            return bind_once(
                extract_or_null(segment, rf"\A&({pattern})"), replace_entity
            )

        return F.coalesce(
            try_decode("[A-Za-z0-9]++;", _decode_named_entity),
            try_decode("#(?:[0-9]++|[xX][0-9a-fA-F]++);?", _decode_numeric_entity),
            try_decode(
                f"(?:{_LEGACY_ENTITY_NAMES}){name_boundary}", _decode_named_entity
            ),
            segment,
        )

    decoded = F.array_join(F.transform(F.split(text, "(?=&)"), decode_segment), "")
    return F.when(F.contains(text, F.lit("&")), decoded).otherwise(text)


def _lookup_entity(lookup: str, key: Column) -> Column:
    tail = F.call_function(
        "substring_index", F.lit(lookup), F.concat(F.lit(" &"), key), F.lit(-1)
    )
    return extract_or_null(F.substring_index(tail, " ", 1), r"(?s)\A=(.*)")


def _decode_named_entity(name: Column) -> Column:
    return _lookup_entity(_NAMED_ENTITIES, F.concat(name, F.lit(" ")))


def _decode_numeric_entity(name: Column) -> Column:
    def decode_code_point(code_point: Column) -> Column:
        is_valid = (code_point <= _MAX_CODE_POINT) & ~code_point.between(0xD800, 0xDFFF)
        utf32 = F.format_string(
            "0000FEFF%08X",
            F.when(is_valid, code_point).otherwise(_REPLACEMENT_CODE_POINT),
        )
        override = _lookup_entity(
            _NUMERIC_ENTITIES, F.concat(code_point.cast("string"), F.lit(" "))
        )
        return F.coalesce(override, F.decode(F.unhex(utf32), "UTF-32"))

    parsed_hex = F.conv(
        extract_or_null(name, r"\A#[xX]0*([0-9a-fA-F]{1,6});?\z"), 16, 10
    )
    code_point = F.coalesce(
        extract_or_null(name, r"\A#([0-9]++)"), parsed_hex
    ).try_cast("int")
    return F.when(F.isnotnull(name), bind_once(code_point, decode_code_point))

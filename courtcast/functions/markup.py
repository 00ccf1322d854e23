r"""Building blocks for Java regular expressions that scan HTML tag by tag.

A search has the form ``\G`` + :func:`skip_until_pattern` + the target tag. It resumes where the
previous match ended and consumes whole comments, scripts and tags, so markup inside a comment,
script or attribute value is never mistaken for an element. Repeated groups are possessive, so
a page is scanned in linear time and constant stack space.

Unless noted otherwise, each pattern matches what follows a ``<``.
"""

REGEX_FLAGS = "(?is)"
ANY_TAG_NAME = r"[a-z][^\s/>]*+"
_ATTRIBUTE_VALUE = r"""(?>"[^"]*"|'[^']*'|[^\s>]*)"""
# Everything between a tag's name and its closing bracket.
ATTRIBUTES = rf"(?:[^>=]+|=\s*{_ATTRIBUTE_VALUE})*+"
# Any start or end tag, including one truncated at the end of the page.
TAG = rf"/?[a-z]{ATTRIBUTES}(?:>|\z)"
# Fast path for runs of bare cells such as ``</td><td>.500</td><td>``, which make up most of a box
# score. One character class skips them much faster than matching tag by tag. A run has no
# attribute values and ends at a tag boundary, so it can only skip tags named with these characters.
BARE_CELL_CHARACTERS = "[-+.:0123456789<>/tdh]"


def tag_name_pattern(names: str) -> str:
    """Build a regex matching any ``|``-separated tag name in full; ``/td`` denotes an end tag."""
    return rf"(?:{names})(?=[\s/>])"


def _raw_text_pattern(name: str) -> str:
    return rf"{tag_name_pattern(name)}.*?(?:<{tag_name_pattern('/' + name)}[^>]*+>|\z)"


# Any non-text content: a comment, a script or style element, or a tag.
MARKUP = rf"(?>!--.*?(?:-->|\z)|{_raw_text_pattern('script')}|{_raw_text_pattern('style')}|{TAG})"


def skip_until_pattern(stop_pattern: str, sees_cells: bool = False) -> str:
    """Build a regex that skips to the next ``<`` followed by ``stop_pattern``, or to end of input.

    ``sees_cells`` disables the bare-cell fast path. It must be set if the stop tag can consist
    entirely of ``BARE_CELL_CHARACTERS``.
    """
    bare_cells = "" if sees_cells else f"{BARE_CELL_CHARACTERS}*>|"
    return rf"(?>[^<]*)(?:<(?:{bare_cells}(?!{stop_pattern})(?:{MARKUP}|))[^<]*)*+"


def attribute_pattern(name: str) -> str:
    """Build a regex matching from the end of a tag name through the first attribute key ``name``."""
    target_attr = rf"{name}(?=[\s/>=])"
    other_attr = rf"[^\s/>][^\s/>=]*(?:\s*=\s*{_ATTRIBUTE_VALUE}|)"
    return rf"(?!>)[\s/]*+(?:(?!>|{target_attr}){other_attr}[\s/]*)*+{target_attr}"


def attribute_value_pattern(name: str) -> str:
    """Extend :func:`attribute_pattern` to capture the unquoted value, which is empty if absent."""
    value_pattern = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    return rf"{attribute_pattern(name)}(?:\s*+=\s*+{value_pattern})?+"


def id_lookahead(value: str) -> str:
    """Build a lookahead, placed after a tag name, asserting that the id is exactly ``value``."""
    return rf"""(?={attribute_pattern("id")}\s*+=\s*+(?-i:"{value}"|'{value}'|{value}[\s>]))"""


def class_lookahead(class_name: str) -> str:
    """Build a lookahead, placed after a tag name, asserting that the tag has ``class_name``.

    The match is case-sensitive and must cover a whole class name.
    """
    quoted_pattern = "|".join(rf"{q}(?:[^{q}]*\s)?{class_name}[\s{q}]" for q in "\"'")
    return rf"(?={attribute_pattern('class')}\s*+=\s*+(?-i:{quoted_pattern}|{class_name}[\s>]))"

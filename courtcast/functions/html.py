"""Column expressions that extract links, text and fragments from HTML pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtcast.functions.arrays import (
    bind_once,
    nesting_levels,
    next_equal_positions,
    prefix_scan,
)
from courtcast.functions.entities import decode_entities
from courtcast.functions.markup import (
    ANY_TAG_NAME,
    ATTRIBUTES,
    BARE_CELL_CHARACTERS,
    REGEX_FLAGS,
    MARKUP,
    TAG,
    attribute_pattern,
    attribute_value_pattern,
    tag_name_pattern,
    skip_until_pattern,
    class_lookahead,
    id_lookahead,
)
from courtcast.functions.text import WHITESPACE, extract_or_null, trim_whitespace

# Elements that have neither content nor an end tag.
_VOID_ELEMENTS = "area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr"
# ``format_string`` placeholder, regex-quoted so that its argument is matched literally.
_QUOTED_PLACEHOLDER = r"\Q%1$s\E"

_LINK_PATTERN = (
    rf"{REGEX_FLAGS}\G{skip_until_pattern(tag_name_pattern('a') + attribute_pattern('href'))}"
    rf"<a(?={attribute_value_pattern('href')}){ATTRIBUTES}>"
)


def visible_text(html: Column) -> Column:
    """Extract text from HTML by stripping markup, decoding entities and trimming whitespace."""
    needs_cleaning = F.rlike(html, F.lit(f"[<&{WHITESPACE}]"))
    text = bind_once(
        F.regexp_replace(html, f"{REGEX_FLAGS}<{MARKUP}", ""), decode_entities
    )
    return F.coalesce(F.when(needs_cleaning, trim_whitespace(text)), html)


def hrefs(html: Column | str) -> Column:
    """Extract all anchor ``href`` values in document order, with entities decoded."""
    raw_hrefs = F.regexp_extract_all(html, F.lit(_LINK_PATTERN), 1)
    return F.transform(raw_hrefs, lambda href: decode_entities(href, in_attribute=True))


def inner_html(html: Column | str, selector: Column | str) -> Column:
    """Return the inner HTML of the first element matching ``selector``, or null if none matches.

    ``selector`` is a literal or a column. It holds one selector such as ``nav``, ``#content`` or
    ``div.ad``, or two separated by a space, where the second matches a descendant of the first.
    An unclosed element extends to the end of the page.
    """
    selector_parts = F.split(F.trim(F.lit(selector)), r"\s+")
    outer = F.get(selector_parts, 0)
    inner = F.get(selector_parts, 1)
    source = extract_or_null(
        html,
        F.format_string(rf"{REGEX_FLAGS}\A%s(<.*)", _skip_to_selector_pattern(outer)),
    )
    if not isinstance(selector, str) or len(selector.split()) > 1:
        inner_source = bind_once(
            source,
            lambda outer_source: _slice_from_first_descendant(
                outer_source, outer, inner
            ),
        )
        source = F.when(F.isnull(inner), source).otherwise(inner_source)
    return F.regexp_replace(
        bind_once(source, _extract_leading_element), rf"{REGEX_FLAGS}\A<{TAG}", ""
    )


def _skip_to_tag_pattern(stop_pattern: Column, stop_text: Column) -> Column:
    """Build :func:`skip_until_pattern` for a stop pattern that varies by row.

    ``stop_text`` is the selector or tag name sought. It determines whether bare cells can safely
    be skipped.
    """
    may_match_cells = F.rlike(stop_text, F.lit(rf"(?i)\A{BARE_CELL_CHARACTERS}*\z"))
    template = F.when(
        may_match_cells, skip_until_pattern("%s", sees_cells=True)
    ).otherwise(skip_until_pattern("%s"))
    return F.printf(template, stop_pattern)


def _start_tag_pattern(selector_part: Column) -> Column:
    """Build the regex for a start tag matching one selector part, such as ``div.ad``."""

    def build_subpattern(prefix: str, template: str, default: str = "") -> Column:
        value = extract_or_null(selector_part, rf"{prefix}([^#.\\]+)")
        subpattern = F.when(F.isnotnull(value), F.format_string(template, value))
        return F.coalesce(subpattern, F.lit(default))

    return F.concat(
        build_subpattern(r"\A", tag_name_pattern(_QUOTED_PLACEHOLDER), ANY_TAG_NAME),
        build_subpattern("#", id_lookahead(_QUOTED_PLACEHOLDER)),
        build_subpattern(r"\.", class_lookahead(_QUOTED_PLACEHOLDER)),
        F.lit(f"{ATTRIBUTES}>"),
    )


def _skip_to_selector_pattern(selector_part: Column) -> Column:
    """Build a regex that skips to the next start tag matching one selector part."""
    return _skip_to_tag_pattern(_start_tag_pattern(selector_part), selector_part)


def _slice_from_first_descendant(
    source: Column, outer: Column, inner: Column
) -> Column:
    """Slice ``source`` from the first ``inner`` start tag nested in any ``outer`` element.

    ``source`` starts at the first outer element, which nearly always contains the match.
    Otherwise, a single pass over all tags finds where each outer element ends.
    """
    outer_pattern = F.format_string(
        rf"{REGEX_FLAGS}\A<(?!{tag_name_pattern(_VOID_ELEMENTS)})%s",
        _start_tag_pattern(outer),
    )
    inner_pattern = F.format_string(rf"{REGEX_FLAGS}\A<%s", _start_tag_pattern(inner))

    def search_segments(segments: Column) -> Column:
        def match_segments(pattern: Column) -> Column:
            # Unlike rlike, regexp_instr recompiles a non-literal pattern only when it changes.
            return F.transform(
                segments, lambda segment: F.regexp_instr(segment, pattern) > 0
            )

        def get_outer_end(is_outer: Column, end: Column) -> Column:
            return F.when(is_outer, F.coalesce(end, F.size(segments))).otherwise(0)

        def slice_from_first_match(running_max_ends: Column) -> Column:
            def get_match_position(is_inner: Column, i: Column) -> Column:
                return F.when(is_inner & (F.get(running_max_ends, i - 1) > i), i + 1)

            start = F.array_min(
                F.transform(
                    bind_once(inner_pattern, match_segments), get_match_position
                )
            )
            return F.array_join(F.slice(segments, start, F.size(segments)), "")

        outer_ends = F.zip_with(
            bind_once(outer_pattern, match_segments),
            _match_end_tags(segments),
            get_outer_end,
        )
        return bind_once(prefix_scan(outer_ends, F.greatest), slice_from_first_match)

    prefix_pattern = F.format_string(
        rf"{REGEX_FLAGS}\A(<{TAG}%s)<", _skip_to_selector_pattern(inner)
    )
    fast_path_match = F.substr(
        source,
        F.length(extract_or_null(_extract_leading_element(source), prefix_pattern)) + 1,
    )
    segment_pattern = (
        rf"{REGEX_FLAGS}\G<{MARKUP}{skip_until_pattern('/?[a-z]', sees_cells=True)}"
    )
    fallback_match = bind_once(
        F.regexp_extract_all(source, F.lit(segment_pattern), 0), search_segments
    )
    return F.coalesce(
        fast_path_match, F.when(F.rlike(source, prefix_pattern), fallback_match)
    )


def _match_end_tags(segments: Column) -> Column:
    """For each start-tag segment, return the index of the matching end-tag segment."""

    def parse_tag(segment: Column, i: Column) -> Column:
        name = F.lower(F.regexp_extract(segment, r"\A</?([^\s/>]*)", 1))
        depth_delta = F.when(F.startswith(segment, F.lit("</")), -1).otherwise(1)
        return F.struct(name.alias("name"), i.alias("at"), depth_delta.alias("step"))

    def pair_tags(sorted_tags: Column) -> Column:
        def resolve_end_tag(tag: Column, match_index: Column) -> Column:
            end = F.get(sorted_tags, match_index)
            return F.struct(
                tag["at"], F.when(end["name"] == tag["name"], end["at"]).alias("end")
            )

        match_indices = next_equal_positions(nesting_levels(sorted_tags["step"]))
        return F.sort_array(F.zip_with(sorted_tags, match_indices, resolve_end_tag))[
            "end"
        ]

    return bind_once(F.sort_array(F.transform(segments, parse_tag)), pair_tags)


def _extract_leading_element(source: Column) -> Column:
    """Extract the element at the start of ``source``, excluding its end tag.

    The source is split before every start and end tag of that name. The matching end tag is the
    first at which start and end tags balance: the k-th end tag at position 2k (1-based).
    """
    name = F.regexp_extract(source, rf"{REGEX_FLAGS}\A<([^\s/>\\]+)", 1)
    skip_pattern = _skip_to_tag_pattern(
        F.format_string(tag_name_pattern(f"/?{_QUOTED_PLACEHOLDER}"), name), name
    )
    pattern = F.format_string(rf"{REGEX_FLAGS}\G<{TAG}%s", skip_pattern)

    def slice_to_end_tag(segments: Column) -> Column:
        end_indices = F.transform(
            segments, lambda segment, i: F.when(F.startswith(segment, F.lit("</")), i)
        )
        matching_end = F.get(
            F.filter(F.array_compact(end_indices), lambda i, k: i == 2 * k + 1), 0
        )
        return F.array_join(
            F.slice(segments, 1, F.coalesce(matching_end, F.size(segments))), ""
        )

    void_tag = extract_or_null(
        source, rf"{REGEX_FLAGS}\A(<{tag_name_pattern(_VOID_ELEMENTS)}{ATTRIBUTES}>)"
    )
    return F.coalesce(
        void_tag, bind_once(F.regexp_extract_all(source, pattern, 0), slice_to_end_tag)
    )

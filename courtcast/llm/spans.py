"""Column expressions that find and replace text spans in near-linear time."""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtcast.functions.arrays import bind_once, prefix_scan

CONTEXT_CHARS = 48


def find_spans(text: Column, pattern: str) -> Column:
    """Find leftmost non-overlapping matches of ``pattern``, which must not match an empty string.

    Each match is a struct of ``start``, ``end``, ``value``, and the context ``before`` and ``after``
    it. Context is limited to ``CONTEXT_CHARS`` characters and stops at the adjacent match.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths, operator.add), build_span)

    def to_spans(matches: Column) -> Column:
        spans = bind_once(
            F.split(text, pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a marker such as ``[EMAIL]``.

    ``spans`` are structs with ``kind``, ``start`` and ``end``, sorted by start. Overlapping spans
    are merged and use the first span's marker.
    """

    def rebuild_text(bound_spans: Column, chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            marker = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), marker),
            )

        suffix = slice_text(F.array_max(max_ends), F.size(chars))
        return F.concat(
            F.array_join(F.transform(bound_spans, build_segment), ""), suffix
        )

    def apply_masks(bound_spans: Column) -> Column:
        masked_text = bind_once(
            F.split(text, ""),
            lambda chars: bind_once(
                prefix_scan(bound_spans["end"], F.greatest),
                lambda max_ends: rebuild_text(bound_spans, chars, max_ends),
            ),
        )
        return F.when(F.size(bound_spans) > 0, masked_text).otherwise(text)

    return bind_once(spans, apply_masks)

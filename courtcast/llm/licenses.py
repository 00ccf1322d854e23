"""Detect licenses by normalizing and hashing texts, then joining them against known digests.

Normalization follows the SPDX matching guidelines. Matching is exact on the normalized text, so a
license with a single word changed does not match. Everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.functions.arrays import bind_once
from courtcast.llm.frames import (
    broadcast_if_small,
    create_literal_table,
    settle,
    select_texts,
)
from courtcast.llm.license_texts import build_license_variants

# Spellings that the SPDX guidelines treat as equivalent, with spaces and hyphens removed. Stems
# cover all forms of a word.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licence": "license",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Leading indentation and comment markers.
_LINE_START = r"(?m)^[^\p{L}\p{N}\n(©]*+"
# Require a year or symbol next, so license body lines starting with "copyright" or "(c)" are kept.
_COPYRIGHT = r"(?:copyright[ \t:]*+(?:\(c\)|©|[0-9]{4}|[<\[{])|\(c\)[ \t]*+[0-9]{4}|©)"
_RIGHTS_RESERVED = r"\n[^\p{L}\p{N}\n]*+all rights reserved[^\p{L}\p{N}\n]*+$"
_BULLET = r"\(?(?:[0-9]{1,2}|[a-z]|[ivx]{2,4})[.)](?=[ \t]++\S)"
_IGNORED_TEXT_PATTERN = (
    rf"{_LINE_START}(?:{_COPYRIGHT}[^\n]*+(?:{_RIGHTS_RESERVED})?|{_BULLET})"
)


def canonical_lines(text: Column) -> Column:
    """Normalize to lowercase letters, digits and newlines, removing copyright lines and bullets."""
    normalized = F.regexp_replace(F.lower(text), _IGNORED_TEXT_PATTERN, "")
    normalized = F.replace(normalized, F.lit("&"), F.lit("and"))
    return F.regexp_replace(normalized, r"[^\p{L}\p{N}\n]++", "")


def canonical_digest(lines: Column) -> Column:
    """Hash :func:`canonical_lines` output with SHA-256, ignoring newlines and spelling variants."""
    normalized = F.replace(lines, F.lit("\n"))
    for variant, standard in SPELLING_VARIANTS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(standard))
    return F.sha2(normalized, 256)


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Find the known licenses that match each full ``text`` or an entire paragraph or line of it.

    ``catalogue`` has one row of ``license`` and ``text`` per known variant and defaults to
    :mod:`courtcast.llm.license_texts`. The result has ``doc_id``, the ``digest`` of the full
    text, the sorted ``licenses``, and ``matched``: the largest matching unit (``text``,
    ``paragraph`` or ``line``), or null if nothing matched.

    Null texts are treated as empty, and texts without words never match. A variant shared by
    several licenses matches all of them. Duplicate rows count once, and null is a valid id. Texts
    may be any length, other columns are ignored, and empty input produces no rows.
    """
    if catalogue is None:
        schema = "license string, text string"
        catalogue = create_literal_table(
            docs.sparkSession, build_license_variants(), schema
        )
    lookup = catalogue.select(
        "license", canonical_lines(F.col("text")).alias("lines")
    ).dropna()
    lookup = lookup.where(F.col("lines").rlike(r"[^\n]"))
    lookup = lookup.select(
        "license", canonical_digest(F.col("lines")).alias("key")
    ).distinct()
    lookup = broadcast_if_small(settle(lookup))

    versioned_docs = select_texts(docs).withColumn("version", F.xxhash64("text"))
    units_by_level = F.posexplode(
        bind_once(canonical_lines(F.col("text")), _split_match_units)
    ).alias("size", "units")
    units = versioned_docs.select("doc_id", "version", units_by_level)
    units = units.select("doc_id", "version", "size", F.explode("units").alias("unit"))
    joined = units.withColumn("key", canonical_digest(F.col("unit"))).join(
        lookup, "key", "left"
    )
    largest_match = F.min(F.when(F.isnotnull("license"), F.col("size")))
    return (
        joined.where("size = 0 OR license IS NOT NULL")
        .groupBy("doc_id", "version")
        .agg(
            F.min_by("key", "size").alias("digest"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.get(F.lit(["text", "paragraph", "line"]), largest_match).alias("matched"),
        )
        .drop("version")
    )


def _split_match_units(lines: Column) -> Column:
    """Return three arrays: the full text, its paragraphs (null if only one), and its lines."""
    paragraphs = F.when(F.contains(lines, F.lit("\n\n")), F.split(lines, r"\n\n++"))
    return F.array(F.array(lines), paragraphs, F.split(lines, "\n"))

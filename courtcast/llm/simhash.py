"""SimHash fingerprinting and neighbour search within a Hamming radius.

Based on Charikar (2002) and Manku, Jain and Das Sarma (2007). Everything runs in the JVM.
"""

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.functions.arrays import bind_once
from courtcast.llm.frames import settle, select_texts
from courtcast.operators.joins import join_lookup

BITS = 64
# A word's weight is its count times its length, both capped. Length is a proxy for rarity, and
# the count cap down-weights stop words. Fingerprints therefore need no corpus statistics and are
# comparable across runs.
FULL_COUNT = 2
FULL_LENGTH = 12
# Each block table bucket is split into pages of roughly this many fingerprints.
PAGE_SIZE = 512

_WORD = r"[\p{L}\p{M}\p{N}]+"


def compute_fingerprints(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a 64-bit ``fingerprint`` of each document's full ``text``.

    Case, punctuation and word order are ignored. Null texts and texts with no words hash to 0, and
    a tied vote yields a 0 bit. Duplicate rows count once; a null id is treated like any other id.
    Texts can be any length, other columns are ignored, and empty input returns no rows.
    """

    def cap_occurrences(words: Column) -> Column:
        return F.filter(
            words, lambda word, i: ~word.eqNullSafe(F.get(words, i - FULL_COUNT))
        )

    words = F.sort_array(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0))
    versioned = select_texts(docs).withColumn("version", F.xxhash64("text"))
    occurrences = versioned.withColumn(
        "word", F.explode_outer(bind_once(words, cap_occurrences))
    )
    votes = occurrences.withColumns(
        {
            "hash": F.xxhash64("word"),
            "weight": F.least(F.zeroifnull(F.length("word")), F.lit(FULL_LENGTH)),
        }
    )
    # A bit's signed vote is the weight of hashes with it set minus the weight of those without.
    bits_sql = " | ".join(
        f"shiftleft(bigint(2 * sum(weight * getbit(hash, {bit})) - sum(weight) > 0), {bit})"
        for bit in range(BITS)
    )
    return (
        votes.groupBy("doc_id", "version")
        .agg(F.expr(bits_sql).alias("fingerprint"))
        .drop("version")
    )


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - hamming_distance(left, right) / BITS


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def find_near_fingerprints(
    fingerprints: DataFrame,
    radius: int = 3,
    key_blocks: int = 3,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each pair of distinct fingerprints within ``radius`` exactly once.

    ``fingerprints`` is the materialized output of :func:`compute_fingerprints` and maps them to
    documents. The result has ``fingerprint``, ``other`` (the larger of the two) and ``distance``.
    """
    neighbours = _search_neighbours(
        _group_by_fingerprint(fingerprints), radius, key_blocks, page_size
    )
    pairs = neighbours.select(
        "fingerprint", F.explode("near.fingerprint").alias("other")
    )
    pairs = pairs.where("fingerprint < other")
    return pairs.withColumn(
        "distance", hamming_distance(F.col("fingerprint"), F.col("other"))
    )


def find_near_documents(
    fingerprints: DataFrame,
    radius: int = 3,
    key_blocks: int = 3,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Add neighbour statistics to the materialized output of :func:`compute_fingerprints`.

    ``n_near`` counts other documents within ``radius``; ``first_near_id`` is the smallest id in that
    radius, including the row's own. Pairs are never exploded, so large clusters stay cheap.
    """
    groups = _group_by_fingerprint(fingerprints)
    neighbour_stats = _search_neighbours(groups, radius, key_blocks, page_size).select(
        "fingerprint",
        F.aggregate(
            "near.n_docs", F.lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias("n_docs"),
        F.array_min("near.first_id").alias("first_id"),
    )
    totals = (
        neighbour_stats.unionByName(groups)
        .groupBy("fingerprint")
        .agg(
            (F.sum("n_docs") - 1).alias("n_near"),
            F.min("first_id").alias("first_near_id"),
        )
    )
    return join_lookup(
        fingerprints.select("doc_id", "fingerprint"), totals, ["fingerprint"]
    )


def _group_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    """Aggregate to one row per fingerprint, with its document count and smallest id."""
    non_null = fingerprints.select("doc_id", "fingerprint").dropna(subset="fingerprint")
    aggregations = F.count("*").alias("n_docs"), F.min("doc_id").alias("first_id")
    return settle(non_null.groupBy("fingerprint").agg(*aggregations))


def _search_neighbours(
    groups: DataFrame, radius: int, key_blocks: int, page_size: int
) -> DataFrame:
    """Return ``fingerprint`` rows whose ``near`` arrays together list each neighbour exactly once.

    Fingerprints are split into ``radius + key_blocks`` blocks. Any two within the radius match on
    at least ``key_blocks`` blocks, so they collide in the table keyed by those blocks. Each pair
    is counted only in the first table where it collides.
    """
    key_masks, skipped_masks = _build_block_masks(radius, key_blocks)
    fingerprint = F.col("fingerprint")
    keys = F.transform(key_masks, lambda mask: fingerprint.bitwiseAND(mask))
    entries = groups.select("*", F.posexplode(keys).alias("table", "key"))
    buckets = entries.groupBy("table", "key").count().where("count > 1")
    buckets = buckets.select(
        "table", "key", F.ceil(F.col("count") / page_size).alias("n_pages")
    )
    entries = settle(join_lookup(entries, buckets, ["table", "key"], "inner"))

    pages = entries.groupBy(
        "table", "key", F.pmod(F.xxhash64(fingerprint), "n_pages").alias("page")
    ).agg(F.collect_list(F.struct(*groups.columns)).alias("stored"))
    page_ids = F.explode(F.sequence(F.lit(0), F.col("n_pages") - 1)).alias("page")
    probes = entries.select("fingerprint", "table", "key", page_ids)

    def is_new_neighbour(candidate: Column) -> Column:
        diff_bits = fingerprint.bitwiseXOR(candidate["fingerprint"])
        matched_earlier = F.exists(
            skipped_masks[F.col("table")],
            lambda block: diff_bits.bitwiseAND(block) == 0,
        )
        return F.bit_count(diff_bits).between(1, radius) & ~matched_earlier

    joined = join_lookup(probes, pages, ["table", "key", "page"], "inner")
    return joined.select(
        "fingerprint", F.filter("stored", is_new_neighbour).alias("near")
    )


def _build_block_masks(radius: int, key_blocks: int) -> tuple[Column, Column]:
    """Return each table's key mask and the masks of the blocks its key skips.

    Masking the selected blocks is equivalent to permuting them to the front to form the key.
    """
    n_blocks = radius + key_blocks
    if radius < 0 or key_blocks < 1 or n_blocks > BITS:
        raise ValueError(
            f"no block tables for radius {radius} with {key_blocks} key blocks"
        )
    boundaries = [BITS * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]

    def to_sql_array(masks: list[int]) -> str:
        signed_literals = ", ".join(
            f"{mask - (mask >> (BITS - 1) << BITS)}L" for mask in masks
        )
        return f"cast(array({signed_literals}) AS array<bigint>)"

    tables = list(combinations(blocks, key_blocks))
    skipped = [
        [b for b in blocks if b < max(table) and b not in table] for table in tables
    ]
    key_masks = to_sql_array([sum(table) for table in tables])
    return F.expr(key_masks), F.expr(f"array({', '.join(map(to_sql_array, skipped))})")

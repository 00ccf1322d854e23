"""Word shingle sets, and lossless blocking that assigns similar sets to the same cells.

Both blocking steps use prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): under a global sort
order, two sets with enough overlap must share elements in their prefixes. Shingles are stored as
64-bit hashes, so for two 20,000-word texts the probability of an off-by-one count is below 1e-10.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.llm.batches import (
    to_list_array,
    split_batches,
    splitmix64_finalize,
    split_words,
)
from courtcast.llm.frames import broadcast_if_small, settle
from courtcast.operators.joins import join_lookup, deduplicate_by_key
from courtcast.sources.folders import scratch_scope

_PREFIXES_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, slack bigint, head array<bigint>"
)
_SETS_SCHEMA = "class_id bigint, size int, shingles array<bigint>"


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    yields a single shingle of all its words, and a text with no words yields none.
    """

    def hash_shingles(columns: Sequence[np.ndarray]) -> np.ndarray:
        return reduce(
            lambda acc, hashes: splitmix64_finalize(acc + hashes), columns, 0
        ).view(np.int64)

    distinct_words, codes, offsets = split_words(pc.ascii_lower(texts))
    word_bytes = distinct_words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)
    word_hashes = np.append(word_hashes[codes], np.zeros(width, np.uint64))
    shingle_hashes = hash_shingles(
        [word_hashes[i : i + len(codes)] for i in range(width)]
    )
    sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
            sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
        else:
            sets.append(
                hash_shingles(word_hashes[start:end, None])
                if end > start
                else shingle_hashes[:0]
            )
    return sets


def deduplicate_and_prefilter(
    texts: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Group identical sets into equivalence classes and prune sets that cannot have a match.

    Only each document's prefix, in hash order, is indexed. A document with too many shingles that
    appear in no other prefix cannot have a match. Returns two DataFrames: all documents, with
    ``doc_id``, ``n_shingles`` and ``class_id`` (the smallest id with the same set); and the
    remaining classes, with ``class_id``, ``size`` and ``shingles``.
    """
    with scratch_scope() as retain:
        prefixes = settle(
            texts.mapInArrow(
                partial(_compute_prefixes, width, threshold), _PREFIXES_SCHEMA
            )
        )
        postings = prefixes.select(
            "doc_id", F.explode("head").alias("shingle")
        ).groupBy("shingle")
        postings = postings.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n_posts")
        )
        unshared_counts = settle(
            postings.where("n_posts = 1").groupBy("doc_id").count()
        )

        largest_set = F.max(F.struct("n_shingles", "digest", "slack")).alias("set")
        docs = prefixes.groupBy("doc_id").agg(largest_set, F.count("*").alias("n_rows"))
        # Rows with a duplicate id have their postings counted together, so pruning them is unsafe.
        is_candidate = F.expr(
            "set.n_shingles > 0 AND (n_rows > 1 OR zeroifnull(count) <= set.slack)"
        )
        docs = docs.join(unshared_counts, "doc_id", "left").select(
            "doc_id",
            "set.n_shingles",
            F.when(is_candidate, F.col("set.digest")).alias("digest"),
        )
        docs = settle(docs)
        candidates = docs.where("digest IS NOT NULL")
        singletons = docs.where("digest IS NULL")
        classes = settle(
            candidates.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
        )
        members = join_lookup(candidates, classes, ["digest"])
        members = members.unionByName(
            singletons.withColumn("class_id", F.col("doc_id"))
        )

        class_texts = texts.toDF("class_id", "text").join(
            broadcast_if_small(classes), "class_id"
        )
        sets = deduplicate_by_key(
            class_texts.mapInArrow(partial(_compute_full_sets, width), _SETS_SCHEMA),
            ["class_id"],
        )
        return retain(settle(members.drop("digest"))), retain(settle(sets))


def route_to_cells(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``cell``, ``class_id`` and ``size`` rows such that any two similar sets share a cell.

    Shingles are ordered by ascending frequency, so boilerplate sorts last and does not affect
    routing. A shingle's cell is the smallest class id containing it, and each set is assigned to
    the cells of its prefix. The many shingles shared by near-duplicates thus map to few cells.

    In the shared cell, the smaller set is also flagged ``leads``: it could match a set of its own
    size there. This avoids comparing pages that share a template but fall below the threshold.
    """
    postings = sets.select("class_id", "size", F.explode("shingles").alias("shingle"))
    with scratch_scope() as retain:
        frequencies = postings.groupBy("shingle")
        frequencies = frequencies.agg(
            F.count("*").alias("n_sets"), F.min("class_id").alias("cell")
        )
        shared_postings = postings.join(
            settle(frequencies.where("n_sets > 1")), "shingle"
        )
        cell_counts = shared_postings.groupBy(
            "class_id", "size", "n_sets", "cell"
        ).count()
        frequency_window = Window.partitionBy("class_id").orderBy(
            F.desc("n_sets"), F.desc("cell")
        )
        cell_counts = cell_counts.withColumn(
            "from_here", F.sum("count").over(frequency_window)
        )
        overlap_bounds = cell_counts.groupBy("cell", "class_id", "size").agg(
            F.max("from_here").alias("reach")
        )

        def can_overlap(min_fraction: Fraction) -> Column:
            return F.expr(
                f"reach * {min_fraction.denominator} >= size * {min_fraction.numerator}L"
            )

        # The entire overlap of two similar sets lies at or after their first shared shingle.
        members = overlap_bounds.withColumn(
            "leads", can_overlap(2 * threshold / (1 + threshold))
        )
        return retain(settle(members.where(can_overlap(threshold)).drop("reach")))


def _compute_prefixes(
    width: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute prefixes sized for all the shingles a match may lack, plus ``extra_length`` more.

    The first ``extra_length`` shingles a set shares with a match therefore lie in its prefix. The
    smallest possible match guarantees the fewest, and ``slack`` is the remaining prefix length.
    """

    def extra_length(size: int) -> int:
        return 4 + size // 12

    for batch in split_batches(batches):
        sets = shingle_sets(batch["text"], width)
        prefixes = []
        slacks = []
        for shingles in sets:
            min_overlap = math.ceil(threshold * len(shingles))
            prefixes.append(
                shingles[: len(shingles) - min_overlap + extra_length(len(shingles))]
            )
            slacks.append(
                len(prefixes[-1]) - min(min_overlap, extra_length(min_overlap))
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": list(map(len, sets)),
                "digest": list(map(_digest, sets)),
                "slack": slacks,
                "head": to_list_array(prefixes),
            }
        )


def _compute_full_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = shingle_sets(batch["text"], width)
        columns = [
            batch["class_id"],
            pa.array(map(len, sets), pa.int32()),
            to_list_array(sets),
        ]
        digest_matches = pc.equal(batch["digest"], pa.array(map(_digest, sets)))
        yield pa.record_batch(columns, ["class_id", "size", "shingles"]).filter(
            digest_matches
        )


def _digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())

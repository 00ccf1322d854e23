"""Mix sources to target weights using proportionate-fair (Pfair) scheduling.

Based on Baruah, Cohen, Plaxton and Varvel (1996). For a source with share ``w``, block ``k``
(zero-based) is released at slot ``floor(k / w)`` and is due before slot ``ceil((k + 1) / w)``. Each
slot is assigned to the released block with the earliest deadline. In every prefix of ``t`` slots,
the source's block count then differs from ``w * t`` by less than one.

Documents stay in the JVM. Only the schedule for one period is computed on the driver, from the
weights alone, because each slot depends on the preceding ones.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.llm.frames import (
    broadcast_if_small,
    create_literal_table,
    settle,
    with_prefix_sum,
)
from courtcast.operators.joins import join_lookup

# Key for the fallback weight shared by null sources and sources without an explicit weight.
OTHER_SOURCES = None
# Maximum sum of the weights passed to ``mix_sources``, which also bounds its broadcast tables.
MAX_PERIOD = 10_000
# The schedule is written in batches of this many slots to bound memory use for long periods.
SLOTS_PER_WRITE = 250_000


def compute_tempered_targets(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Compute a ``target`` document count for each ``source`` that downsamples large sources.

    A source with ``r`` times the mean document count gets ``r ** exponent`` times the mean,
    rounded to the nearest integer. Sources at or below the mean keep their size. Null is a valid
    source, and duplicate rows count once.
    """
    sizes = settle(docs.select("doc_id", "source").distinct().groupBy("source").count())
    size = F.col("count")
    mean = sizes.agg(F.avg("count")).first()[0] or 1.0
    target = F.least(size, F.round(mean * (size / mean) ** exponent).cast("bigint"))
    return sizes.select(
        "source", F.when(size > mean, target).otherwise(size).alias("target")
    )


def mix_tempered(
    docs: DataFrame, exponent: float = 0.5, block_size: int = 4, seed: int = 0
) -> DataFrame:
    """Interleave any number of sources, weighted by :func:`compute_tempered_targets`.

    Blocks and output columns are the same as in :func:`mix_sources`. Each source's weight is the
    number of blocks needed for its target, and the mix spans one period. It therefore includes
    every document from sources at or below the mean size, and the target count, rounded up to a
    whole block, from larger ones. Later blocks keep the slots they would get if no source ran out.
    """
    if exponent < 0:
        raise ValueError("exponent must be 0 or more")
    spark = docs.sparkSession
    doc_keys = docs.select("doc_id", "source").distinct()
    doc_keys = settle(doc_keys.withColumn("draw", F.xxhash64("doc_id", F.lit(seed))))
    n_blocks = F.expr(f"(target + {block_size - 1}) DIV {block_size}")
    sources = compute_tempered_targets(doc_keys, exponent).select(
        "source", n_blocks.alias("quota")
    )

    # Sources of equal weight share a lane round-robin. Each turn's window is contained in its
    # block's window, so all deadlines are met, and n slots need fewer than sqrt(2 * n) lanes.
    lanes = sorted(sources.groupBy("quota").count().collect())
    quotas = [quota * n_sources for quota, n_sources in lanes]
    period = max(1, sum(quotas))
    lanes = [(lane, quota, n_sources) for lane, (quota, n_sources) in enumerate(lanes)]
    lanes = create_literal_table(spark, lanes, "lane int, quota bigint, members bigint")
    sources = with_prefix_sum(sources, "member", F.lit(1), ["source"], by=["quota"])
    sources = broadcast_if_small(settle(sources.join(F.broadcast(lanes), "quota")))

    ranked = with_prefix_sum(
        doc_keys, "rank", F.lit(1), ["draw", "doc_id"], by=["source"]
    )
    ranked = ranked.withColumn("block", F.expr(f"rank DIV {block_size}"))
    blocks = join_lookup(ranked, sources, ["source"])
    blocks = blocks.withColumn("turn", F.expr("block % quota * members + member"))
    blocks = blocks.join(
        broadcast_if_small(_build_period_schedule(spark, quotas)), ["lane", "turn"]
    )
    slot = F.expr(f"block DIV quota * {period} + slot")
    return _assign_positions(
        blocks.withColumn("slot", slot), block_size, period, end=period
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, int],
    block_size: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position that interleaves the sources in proportion to ``weights``.

    Each source is randomly ordered using ``seed`` and split into blocks of ``block_size``
    documents; the last block may be partial. The result has one row per ``doc_id`` and ``source``,
    with the source's ``share``, the document's ``block`` and its offset ``place`` in that block,
    the block's ``release``, ``deadline`` and ``slot``, and ``in_mix``. The mix order is ``slot``,
    then ``place``, and the mix ends as soon as any source is exhausted. Later blocks keep the
    slots they would get if that source had more documents.

    Sources with weight 0, or with neither an explicit weight nor an ``OTHER_SOURCES`` fallback,
    get null slots and are excluded from the mix. Weights for sources without documents are
    ignored. Deadline ties are broken by source name. Duplicate rows count once, and null is a
    valid id. Texts and other columns are not read, and empty input produces no rows.
    """
    if any(weight < 0 or weight != int(weight) for weight in weights.values()):
        raise ValueError("weights must be whole numbers, 0 or more")
    if max(len(weights), sum(weights.values())) > MAX_PERIOD:
        raise ValueError(f"weights must add up to at most {MAX_PERIOD}")
    spark = docs.sparkSession
    names = [
        *sorted(name for name in weights if name is not OTHER_SOURCES),
        OTHER_SOURCES,
    ]
    lanes = create_literal_table(spark, enumerate(names), "lane int, source string")
    doc_keys = (
        docs.select("doc_id", "source")
        .distinct()
        .join(F.broadcast(lanes), "source", "left")
    )
    doc_keys = doc_keys.fillna({"lane": len(names) - 1})
    doc_keys = settle(doc_keys.withColumn("draw", F.xxhash64("doc_id", F.lit(seed))))
    sizes = dict(doc_keys.groupBy("lane").count().collect())
    quotas = [
        int(weights.get(name, 0)) if i in sizes else 0 for i, name in enumerate(names)
    ]
    period = max(1, sum(quotas))
    schedule = F.broadcast(_build_period_schedule(spark, quotas))

    def assign_slots(blocks: DataFrame) -> DataFrame:
        """Add ``slot`` from a repeating schedule that gives each lane its quota per ``period``."""
        quota = F.nullif(_long_array_literal(quotas)[F.col("lane")], F.lit(0))
        blocks = blocks.withColumn("quota", quota).withColumn(
            "turn", F.expr("block % quota")
        )
        slot = F.expr(f"block DIV quota * {period} + slot")
        return blocks.join(schedule, ["lane", "turn"], "left").withColumn("slot", slot)

    first_missing = [(lane, -(-size // block_size)) for lane, size in sizes.items()]
    first_missing = create_literal_table(spark, first_missing, "lane int, block bigint")
    end = assign_slots(first_missing).agg(F.min("slot")).first()[0] or 0

    ranked = with_prefix_sum(
        doc_keys, "rank", F.lit(1), ["draw", "doc_id", "source"], by=["lane"]
    )
    blocks = assign_slots(ranked.withColumn("block", F.expr(f"rank DIV {block_size}")))
    return _assign_positions(blocks, block_size, period, end)


def _assign_positions(
    blocks: DataFrame, block_size: int, period: int, end: int
) -> DataFrame:
    """Select the output columns for a mix that ends at slot ``end`` (exclusive)."""
    block, quota = F.col("block"), F.col("quota")
    return blocks.select(
        "doc_id",
        "source",
        (F.zeroifnull(quota) / period).alias("share"),
        "block",
        (F.col("rank") % block_size).alias("place"),
        _release_slot(block, quota, period).alias("release"),
        _deadline_slot(block, quota, period).alias("deadline"),
        "slot",
        F.coalesce(F.col("slot") < end, F.lit(False)).alias("in_mix"),
    )


def _build_period_schedule(spark: SparkSession, quotas: Sequence[int]) -> DataFrame:
    """Build one earliest-deadline-first period, mapping each ``(lane, turn)`` to a ``slot``."""
    chunks = [create_literal_table(spark, [], "slot bigint, lane bigint, turn bigint")]
    for batch in batched(_iter_edf_slots(quotas), SLOTS_PER_WRITE):
        exploded = F.inline(F.arrays_zip(*map(_long_array_literal, zip(*batch)))).alias(
            "slot", "lane", "turn"
        )
        chunks.append(settle(spark.range(1, numPartitions=1).select(exploded)))
    # Union pairwise to keep the query plan shallow.
    while len(chunks) > 1:
        chunks = [reduce(DataFrame.unionByName, pair) for pair in batched(chunks, 2)]
    return chunks[0]


def _iter_edf_slots(quotas: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Yield ``(slot, lane, turn)`` for one period; ``turn`` counts the lane's earlier slots."""
    period = sum(quotas)
    pending_heap = [(0, lane, 0) for lane, quota in enumerate(quotas) if quota]
    ready_heap = []
    for slot in range(period):
        while pending_heap and pending_heap[0][0] <= slot:
            _, lane, turn = heapq.heappop(pending_heap)
            heapq.heappush(
                ready_heap, (-(-(turn + 1) * period // quotas[lane]), lane, turn)
            )
        _, lane, turn = heapq.heappop(ready_heap)
        heapq.heappush(
            pending_heap, ((turn + 1) * period // quotas[lane], lane, turn + 1)
        )
        yield slot, lane, turn


def _release_slot(block: Column, quota: Column, period: int) -> Column:
    return F.call_function("div", block * period, quota)


def _deadline_slot(block: Column, quota: Column, period: int) -> Column:
    return F.call_function("div", (block + 1) * period + quota - 1, quota)


def _long_array_literal(values: Sequence[int]) -> Column:
    return F.from_json(F.lit(str(list(values))), "array<bigint>")

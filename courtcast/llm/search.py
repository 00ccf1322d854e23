"""Exact top-k inner product search using term-at-a-time scoring over an inverted index.

The corpus is hash-partitioned into shards and the queries into blocks, both of bounded size. Each
block-shard pair is scored in one task, which keeps the top k per query; Spark merges the results.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.functions.arrays import bind_once
from courtcast.llm.batches import to_list_array, from_list_array
from courtcast.llm.frames import settle

# Target size of a shard or query block, measured as postings plus one per row.
BLOCK_POSTINGS = 1_000_000
# Posting lists that cover at least this fraction of a shard's rows are stored as dense arrays,
# because a dense add is faster than a scatter-add.
DENSE_LIST_FRACTION = 1 / 8

_INT64_INFO = np.iinfo(np.int64)
_TOP_K_SCHEMA = "query_id bigint, vec_id array<bigint>, score array<bigint>"


def quantize(vector: Column, scale: float) -> Column:
    """Quantize a dense vector to a sparse map from ``i`` to ``floor(scale * vector[i])``.

    Zeros are omitted. Returns null if the vector is null or has a null, NaN or infinite component.
    """

    def to_map_entry(value: Column, i: Column) -> Column:
        return bind_once(
            F.floor(value * scale),
            lambda weight: F.when(weight != 0, F.struct(i, weight)),
        )

    values = vector.cast("array<double>")
    is_finite = F.forall(values, lambda value: F.abs(value) < math.inf)
    return F.when(
        is_finite,
        F.map_from_entries(F.array_compact(F.transform(values, to_map_entry))),
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_postings: int = BLOCK_POSTINGS,
) -> DataFrame:
    """Return the top ``k`` corpus rows by inner product for each query, or all if there are fewer.

    Both inputs have ``vec_id`` and ``vector``, a map from integer terms to integer weights. The
    result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller
    id, and a row that shares no terms with the query scores 0. With ``exclude_self``, the row with
    the query's own id is excluded.

    Rows with a null id or vector are dropped, and null weights are treated as 0. Rows are
    deduplicated by id, keeping the one whose terms and weights sort last. Scores are clamped to
    the int64 range. An empty vector scores 0, other columns are ignored, and the result is empty
    if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    cores = corpus.sparkSession.sparkContext.defaultParallelism
    corpus, n_shards = _prepare_vectors(corpus, block_postings)
    queries, n_blocks = _prepare_vectors(queries, block_postings)
    n_blocks = max(n_blocks, math.ceil(cores / n_shards))

    def bucket_and_replicate(
        vectors: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        bucketed = vectors.withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        # Size partitions by compute cost, which Spark cannot infer from the data size.
        n_partitions = min(2 * n_blocks * n_shards, 64 * cores)
        return replicated.repartition(n_partitions, "block", "shard").groupBy(
            "block", "shard"
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, exclude_self)

    blocks = bucket_and_replicate(queries, "block", n_blocks, "shard", n_shards)
    shards = bucket_and_replicate(corpus, "shard", n_shards, "block", n_blocks)
    shard_results = blocks.cogroup(shards).applyInArrow(search, _TOP_K_SCHEMA)
    hits = shard_results.select("query_id", F.inline(F.arrays_zip("vec_id", "score")))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _prepare_vectors(vectors: DataFrame, block_postings: int) -> tuple[DataFrame, int]:
    """Return ``terms`` and ``weights`` deduplicated by id, and the number of blocks required."""
    postings = F.struct(
        F.map_keys("vector").alias("terms"),
        F.transform(F.map_values("vector"), lambda w: F.coalesce(w, F.lit(0))).alias(
            "weights"
        ),
    )
    valid_vectors = vectors.select(F.col("vec_id").cast("bigint"), "vector").dropna()
    deduplicated = valid_vectors.groupBy("vec_id").agg(
        F.max(postings).alias("postings")
    )
    materialized = settle(deduplicated.select("vec_id", "postings.*"))
    total_size = materialized.agg(F.sum(F.size("terms") + 1)).first()[0] or 1
    return materialized, math.ceil(total_size / block_postings)


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    if not len(block) or not len(shard):
        empty = pa.array([], pa.list_(pa.int64()))
        return pa.table({"query_id": empty.values, "vec_id": empty, "score": empty})
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    score_dtype = _choose_score_dtype(block, shard)
    index = _build_inverted_index(shard, score_dtype)
    hit_ids, hit_scores = [], []
    queries = zip(from_list_array(block["terms"]), from_list_array(block["weights"]))
    for query_id, (terms, weights) in zip(block["vec_id"].to_pylist(), queries):
        scores = np.zeros(len(ids), score_dtype)
        for term, weight in zip(terms.tolist(), weights.tolist()):
            if term in index:
                posting_rows, posting_weights = index[term]
                scores[posting_rows] += weight * posting_weights
        if score_dtype is object:
            scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        top_indices = _top_n_indices(scores, k + 1)
        top_indices = (
            top_indices[ids[top_indices] != query_id] if exclude_self else top_indices
        )
        hit_ids.append(ids[top_indices])
        hit_scores.append(scores[top_indices].astype(np.int64))
    columns = [block["vec_id"], to_list_array(hit_ids), to_list_array(hit_scores)]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _choose_score_dtype(block: pa.Table, shard: pa.Table) -> type:
    """Return the narrowest integer dtype that can accumulate the scores without overflow."""

    def get_max_abs_weight(vectors: pa.Table) -> int:
        min_max = pc.min_max(pc.list_flatten(vectors["weights"])).as_py()
        return max(1, *(abs(value or 0) for value in min_max.values()))

    max_terms = max(1, pc.max(pc.list_value_length(block["terms"])).as_py())
    bound = max_terms * get_max_abs_weight(block) * get_max_abs_weight(shard)
    return np.int32 if bound < 2**31 else np.int64 if bound < 2**63 else object


def _build_inverted_index(
    shard: pa.Table, score_dtype: type
) -> dict[int, tuple[np.ndarray | slice, np.ndarray]]:
    """Map each term to its posting list of row indices and weights."""
    terms = pc.list_flatten(shard["terms"]).to_numpy()
    term_order = np.argsort(terms, kind="stable")
    rows = pc.list_parent_indices(shard["terms"].combine_chunks()).to_numpy()[
        term_order
    ]
    weights = (
        pc.list_flatten(shard["weights"]).to_numpy()[term_order].astype(score_dtype)
    )
    unique_terms, starts = np.unique(terms[term_order], return_index=True)
    index = {}
    for term, start, end in zip(
        unique_terms.tolist(), starts, [*starts[1:], len(terms)]
    ):
        index[term] = rows[start:end], weights[start:end]
        if end - start >= DENSE_LIST_FRACTION * len(shard):
            dense_weights = np.zeros(len(shard), score_dtype)
            dense_weights[rows[start:end]] = weights[start:end]
            index[term] = slice(None), dense_weights
    return index


def _top_n_indices(scores: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the top ``n`` scores using a partial sort. Ties go to lower indices."""
    if len(scores) <= n:
        return np.arange(len(scores))
    cutoff = np.partition(scores, -n)[-n]
    above_cutoff = np.flatnonzero(scores > cutoff)
    return np.concatenate(
        [above_cutoff, np.flatnonzero(scores == cutoff)[: n - len(above_cutoff)]]
    )

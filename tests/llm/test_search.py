import math
import random

import pytest
from pyspark.sql import functions as F

from courtcast.llm import queries, search
from tests.llm.corpus import make_partitioned_df
from tests.support import assert_rows, read_rows

SCHEMA = "vec_id bigint, vector map<bigint, bigint>"


def brute_force_top_k(query_vectors, vectors, k, skip_own_id=True):
    for query_id, query in query_vectors.items():
        scores = {
            vec_id: sum(weight * vector.get(term, 0) for term, weight in query.items())
            for vec_id, vector in vectors.items()
            if vec_id != query_id or not skip_own_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        yield from (
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, start=1)
        )


def make_vectors_df(spark, rows):
    return spark.createDataFrame(list(rows), SCHEMA).withColumn("block", F.lit("?"))


@pytest.mark.parametrize("k, largest, skip_own_id", [(5, 2, True), (500, 10**8, False)])
def test_matches_brute_force_on_sparse_vectors_with_ties(
    spark, k, largest, skip_own_id
):
    rng = random.Random(k)
    terms = [0, 1, 2] * 20 + [10**12 + i for i in range(60)]
    vectors = {
        vec_id: {
            term: rng.randint(-largest, largest)
            for term in rng.sample(terms, vec_id % 6)
        }
        for vec_id in range(-100, 200)
    }
    query_vectors = {vec_id: vectors[vec_id] for vec_id in range(-100, 200, 7)} | {
        999: {-5: 1}
    }
    input_dfs = make_vectors_df(spark, query_vectors.items()), make_vectors_df(
        spark, vectors.items()
    )
    result_df = search.top_k(*input_dfs, k, skip_own_id, block_postings=120)
    assert_rows(result_df, brute_force_top_k(query_vectors, vectors, k, skip_own_id))


def test_matches_brute_force_on_sample_embeddings(spark, data_dir):
    vectors = {
        row["vec_id"]: {i: math.floor(64 * x) for i, x in enumerate(row["embedding"])}
        for row in read_rows(data_dir, "embeddings")
        if row["embedding"] is not None
    }
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0
    }
    assert_rows(
        queries.highest_inner_products(spark, data_dir),
        brute_force_top_k(query_vectors, vectors, 20),
    )


def test_only_finite_vectors_are_quantized(spark):
    embeddings = [[0.5, 0.0, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = make_partitioned_df(
        spark, enumerate(embeddings), "vec_id bigint, embedding array<float>"
    )
    actual = sorted(df.select("vec_id", search.quantize(df.embedding, 64.0)).collect())
    assert [vector for _, vector in actual] == [
        {0: 32, 2: -1},
        {},
        None,
        None,
        None,
        None,
    ]


def test_handles_nulls_duplicates_and_overflow(spark):
    edge_cases = [
        (1, {0: 2**40}),
        (2, {0: 2**40}),
        (3, {0: 1}),
        (3, {0: 2}),
        (4, {0: None}),
        (5, None),
    ]
    vectors_df = make_vectors_df(spark, [*edge_cases, (None, {0: 9})] * 2)
    expected = [(1, 1, 2, 2**63 - 1), (1, 2, 3, 2**41), (1, 3, 4, 0)]
    assert_rows(
        search.top_k(vectors_df.where("vec_id IN (1, 5)"), vectors_df, 9), expected
    )


def test_handles_empty_input(spark):
    single_row_df = make_vectors_df(spark, [(1, {0: 1})])
    empty_df = make_vectors_df(spark, [])
    for queries_df, vectors_df in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert_rows(search.top_k(queries_df, vectors_df, 3), [])

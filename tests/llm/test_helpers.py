"""Check prefix sums, spans and connected components against plain Python reference results."""

import random
import re
from collections import Counter
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import functions as F

from courtcast.llm import batches
from courtcast.llm.components import connected_components
from courtcast.llm.frames import with_prefix_sum
from courtcast.llm.spans import find_spans, mask_spans
from courtcast.sources.tables import create_small_df
from tests.support import assert_rows, evaluate_column_function


def test_prefix_sum_handles_skewed_group_across_partitions(spark, many_partitions):
    rng = random.Random(0)
    totals = Counter()
    expected = []
    for position in range(600):
        group = rng.choice(["hot"] * 6 + ["a", "z", None])
        amount = rng.randrange(9)
        expected.append((group, position, amount, totals[group]))
        totals[group] += amount
    df = create_small_df(
        spark, [row[:3] for row in expected], "g string, place int, amount int"
    )
    assert_rows(
        with_prefix_sum(df, "total", F.col("amount"), ["place"], ["g"]), expected
    )


def test_span_offsets_use_code_points(spark):
    texts = ["", "7", "🏀12é 345", "no digits", "1 " * 40]
    for text, spans in zip(
        texts, evaluate_column_function(spark, lambda t: find_spans(t, "[0-9]+"), texts)
    ):
        assert [(s["start"], s["end"]) for s in spans] == [
            match.span() for match in re.finditer("[0-9]+", text)
        ]


def test_mask_spans_merges_overlapping_spans(spark):
    spans = F.expr(
        "cast(array((1, 4, 'a'), (2, 3, 'b'), (3, 6, 'c'), (6, 7, 'd'))"
        " AS array<struct<start: int, end: int, kind: string>>)"
    )
    assert evaluate_column_function(
        spark, lambda text: mask_spans(text, spans), ["🏀12345678"]
    ) == ["🏀[A][D]78"]


def test_split_batches_preserves_rows_and_words(monkeypatch):
    monkeypatch.setattr(batches, "PORTION_BYTES", 8)
    texts = ["", " a  b ", "c" * 30, "\t\n", "a\x0bd\xa0e", ""]
    actual = []
    for batch in batches.split_batches([pa.record_batch({"text": texts})]):
        vocabulary, codes, offsets = batches.split_words(batch["text"])
        actual += [
            vocabulary.take(codes[start:end]).to_pylist()
            for start, end in pairwise(offsets)
        ]
    assert actual == [[], ["a", "b"], ["c" * 30], [], ["a", "d\xa0e"], []]


def test_bounded_cache_returns_correct_values_when_full(monkeypatch):
    monkeypatch.setattr(batches, "MEMO_BYTES", 1)
    cache = batches.BoundedCache(str.upper)
    assert [cache[word] for word in "abab"] == list("ABAB")
    assert len(cache) == 1


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(100), 100)
    edges = [
        *pairwise(path_nodes),
        *((500, leaf) for leaf in range(200, 300)),
        (7, 7),
        (900, 900),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 200) for n in [*range(201, 300), 500]
    ]
    assert_rows(
        connected_components(create_small_df(spark, edges * 2, "a long, b long")),
        expected,
    )

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from courtcast.llm import queries, rtree
from courtcast.llm.jaccard import JaccardJoin
from tests.llm.corpus import replace_random_words, random_text, make_partitioned_df
from tests.support import assert_rows, read_rows


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_pairs(sets, threshold=Fraction(4, 5)):
    """Yield each ID pair and its Jaccard similarity if it is at least ``threshold``."""
    for (a, set_a), (b, set_b) in combinations(sorted(sets.items()), 2):
        if overlap := len(set_a & set_b):
            similarity = Fraction(overlap, len(set_a) + len(set_b) - overlap)
            if similarity >= threshold:
                yield a, b, float(similarity)


def components(sets, edges):
    roots = {doc_id: doc_id for doc_id in sets}
    while any(roots[a] != roots[b] for a, b, _ in edges):
        for a, b, _ in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return [(doc_id, len(sets[doc_id]), root) for doc_id, root in roots.items()]


def make_near_duplicate_corpus():
    """Build clusters of varying similarity, sliding windows, prefixes, duplicates and boilerplate."""
    rng = random.Random(0)
    boilerplate = random_text(3, 60)
    words = random_text(4, 400).split()
    texts = [
        replace_random_words(rng, random_text(seed % 2, 120), rng.randrange(5))
        for seed in range(110)
    ]
    texts += [" ".join(words[start : start + 104]) for start in range(0, 290, 10)]
    texts += [" ".join(random_text(5, 40).split()[:n]) for n in range(1, 41)]
    texts += [
        f"{boilerplate} {random_text(seed, seed % 20)}" for seed in range(100, 160)
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "width, threshold, slice_sets", [(5, "0.8", 6), (2, "0.55", 512)]
)
def test_pairs_and_components_match_brute_force(spark, width, threshold, slice_sets):
    docs = make_near_duplicate_corpus()
    sets = {doc_id: shingles(text, width) for doc_id, text in docs.items()}
    edges = list(brute_force_pairs(sets, Fraction(threshold)))
    join = JaccardJoin(
        make_partitioned_df(spark, docs.items()), width, float(threshold), slice_sets
    )
    assert_rows(join.components().drop("class_id"), components(sets, edges))

    duplicate_ids = {b for _, b, similarity in edges if similarity == 1}
    assert_rows(
        join.pairs(), [edge for edge in edges if duplicate_ids.isdisjoint(edge[:2])]
    )
    degrees = Counter(doc_id for edge in edges for doc_id in edge[:2])
    assert_rows(join.link_counts(), [(doc_id, degrees[doc_id]) for doc_id in docs])


def test_prunes_templated_documents_that_cannot_match(spark):
    template = random_text(0, 89)
    docs = {doc_id: f"{template} {random_text(doc_id, 15)}" for doc_id in range(1, 120)}
    docs |= {
        200: f"{template} {random_text(200, 9)}",
        201: f"{template} {random_text(201, 9)}",
    }
    join = JaccardJoin(make_partitioned_df(spark, docs.items()), slice_sets=8)
    assert_rows(join._members.where("leads").select("class_id"), [(200,), (201,)])
    components_df = join.components().select("doc_id", "component_id")
    assert_rows(components_df, [(doc_id, min(doc_id, 200)) for doc_id in docs])


def test_matches_brute_force_on_sample_documents(spark, data_dir):
    sets = {
        row["doc_id"]: shingles(row["text"]) for row in read_rows(data_dir, "documents")
    }
    result_df = queries.near_duplicate_groups(spark, data_dir).drop("class_id")
    assert_rows(result_df, components(sets, list(brute_force_pairs(sets))))


def test_handles_edge_cases_and_threshold_boundary(spark, many_partitions):
    long_text = random_text(0, 30_000)
    cases = [
        (None, 0, 0),
        (None, 0, 1),
        (" \t\r\n", 0, 2),
        ("Two words", 1, 3),
        ("\x0btwo  WORDS ", 1, 3),
        ("two\xa0words", 1, 5),
        ("É", 1, 6),
        ("é", 1, 7),
        ("a b c d e f g h", 4, 8),
        ("a b c d e f g h i", 5, 8),
        ("a b c d e f g", 3, 10),
        ("la " * 99, 1, 11),
        ("la " * 5, 1, 11),
        ("la " * 4, 1, 13),
        (long_text, 29_996, 14),
        (replace_random_words(random.Random(0), long_text, 300), 29_996, 14),
    ]
    rows = [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    join = JaccardJoin(
        make_partitioned_df(
            spark, [*rows, *rows[:9], (None, "two words"), (9, "a shorter text")]
        )
    )
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]
    assert_rows(join.components().drop("class_id"), expected)


def test_rtree_join_has_full_recall_and_few_false_positives():
    rng = np.random.default_rng(0)
    pools = [rng.integers(-(2**62), 2**62, size) for size in range(60, 180, 4)]
    sets = [rng.choice(pool, len(pool) - 5, replace=False) for pool in pools * 10]
    points = rtree.count_vectors(sets)
    tree = rtree.bulk_load(points, np.arange(len(sets)))
    pairs = rtree.join_trees(points, tree, tree, Fraction(4, 5), lambda *_: True)
    candidate_pairs = [tuple(sorted(pair)) for pair in pairs]
    similar_pairs = {
        edge[:2] for edge in brute_force_pairs(dict(enumerate(map(set, sets))))
    }
    assert similar_pairs <= set(candidate_pairs)
    assert len(set(candidate_pairs)) == len(candidate_pairs) < 1.1 * len(similar_pairs)


def test_handles_empty_input(spark):
    join = JaccardJoin(make_partitioned_df(spark, []))
    assert join.components().count() == join.pairs().count() == 0

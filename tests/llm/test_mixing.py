from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest

import corpus_pipeline
from courtcast.llm import mixing
from courtcast.llm.mixing import (
    OTHER_SOURCES,
    mix_sources,
    mix_tempered,
    compute_tempered_targets,
)
from tests.llm.corpus import has_native_plan, make_partitioned_df
from tests.support import assert_rows, collect_rows

SCHEMA = "doc_id bigint, source string"


def make_corpus(spark, sizes):
    return make_partitioned_df(spark, enumerate(Counter(sizes).elements()), SCHEMA)


def count_by_source(docs_df):
    return dict(docs_df.groupBy("source").count().collect())


def naive_block_schedule(shares, n_blocks):
    """Schedule released blocks earliest deadline first until the selected source is exhausted."""
    scheduled_counts, slot = Counter(), 0
    while True:
        ready_sources = [
            source
            for source, share in shares.items()
            if floor(scheduled_counts[source] / share) <= slot
        ]
        source = min(
            ready_sources,
            key=lambda s: (ceil((scheduled_counts[s] + 1) / shares[s]), s),
        )
        if scheduled_counts[source] == n_blocks[source]:
            return
        yield slot, source, scheduled_counts[source]
        scheduled_counts[source] += 1
        slot += 1


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 5, "b": 3, "c": 2},
        {"a": 24, **dict.fromkeys("bcdefgh", 1)},
        {"a": 97, "b": 89},
    ],
)
def test_mix_matches_reference_schedule_with_lag_under_one_block(
    spark, many_partitions, weights
):
    sizes = dict.fromkeys(weights, 100) | {"a": 700}
    shares = {
        source: Fraction(w, sum(weights.values())) for source, w in weights.items()
    }
    rows = collect_rows(mix_sources(make_corpus(spark, sizes), weights, block_size=3))
    assert sorted(row["doc_id"] for row in rows) == list(range(sum(sizes.values())))
    assert len({(row["slot"], row["place"]) for row in rows}) == len(rows)
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)

    schedule = sorted(
        {(row["slot"], row["source"], row["block"]) for row in rows if row["in_mix"]}
    )
    assert schedule == list(
        naive_block_schedule(shares, {s: ceil(n / 3) for s, n in sizes.items()})
    )
    scheduled_counts = Counter()
    for slot, source, _ in schedule:
        scheduled_counts[source] += 1
        assert all(
            abs(scheduled_counts[s] - share * (slot + 1)) < 1
            for s, share in shares.items()
        )


def test_order_depends_on_seed_not_partitioning(spark):
    docs_df = make_corpus(spark, {"a": 30, "b": 30})
    weights = {"a": 1, "b": 1}
    baseline = collect_rows(mix_sources(docs_df, weights))
    assert_rows(mix_sources(docs_df.repartition(7), weights), baseline)
    assert any(
        row not in baseline
        for row in collect_rows(mix_sources(docs_df, weights, seed=1))
    )


def test_tempering_downsamples_dominant_source_and_keeps_small_sources(spark):
    sizes = {"hot": 900, "a": 60, "b": 30, "x": 4, "y": 3, None: 3}
    docs_df = make_corpus(spark, sizes)
    targets = sizes | {"hot": round((900 * 1000 / 6) ** 0.5)}
    assert (
        dict(
            compute_tempered_targets(
                docs_df.union(docs_df.where("source = 'a'"))
            ).collect()
        )
        == targets
    )
    assert (
        count_by_source(mix_tempered(docs_df, block_size=1).where("in_mix")) == targets
    )


def test_keeps_single_document_sources(spark):
    sizes = {"hot": 800, "a": 120, "b": 78, "rare": 1, None: 1}
    schedule_df = mix_tempered(make_corpus(spark, sizes), block_size=1)
    assert count_by_source(schedule_df.where("in_mix")) == sizes | {"hot": 400}


def test_downsamples_dominant_source_among_many_small_sources(spark):
    sizes = {f"site{i}": 1 + i % 5 for i in range(3000)} | {"hot": 4500}
    docs_df = make_corpus(spark, sizes).selectExpr(
        "*", "'' AS text", "'en' AS lang", "0 AS n_chars"
    )
    # The mean source size is 4.5, so the target is 142 documents, rounded up to 36 blocks.
    assert count_by_source(corpus_pipeline.mix_sources(spark, docs_df, "")) == sizes | {
        "hot": 144
    }


def test_tempered_sources_stay_within_one_block_of_target_share(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(mixing, "SLOTS_PER_WRITE", 1500)
    sizes = {f"site{i}": 1 + i % 23 for i in range(1200)} | {
        "hot": 5000,
        "warm": 700,
        None: 2,
    }
    schedule_df = mix_tempered(make_corpus(spark, sizes))
    assert has_native_plan(schedule_df)
    rows = collect_rows(schedule_df)
    mean_size = sum(sizes.values()) / len(sizes)
    quotas = {
        source: ceil(min(n, round((n * mean_size) ** 0.5)) / 4)
        for source, n in sizes.items()
    }
    period = sum(quotas.values())
    assert sorted(row["doc_id"] for row in rows) == list(range(sum(sizes.values())))
    assert len({(row["slot"], row["place"]) for row in rows}) == len(rows)
    assert {row["slot"] for row in rows if row["in_mix"]} == set(range(period))
    for row in rows:
        share = Fraction(quotas[row["source"]], period)
        block = row["block"]
        assert row["share"] == float(share)
        assert floor(block / share) == row["release"] <= row["slot"]
        assert row["slot"] < row["deadline"] == ceil((block + 1) / share)


def test_handles_nulls_duplicates_and_unweighted_or_empty_sources(spark):
    docs_df = make_partitioned_df(
        spark, [(None, "a"), (2, None), (3, "zero"), (4, "unnamed")] * 2, SCHEMA
    )
    weights = {"a": 1, "zero": 0, "absent": 5}
    schedule_df = mix_sources(docs_df, weights).select(
        "doc_id", "share", "slot", "in_mix"
    )
    assert_rows(
        schedule_df, [(None, 1.0, 0, True), *((i, 0.0, None, False) for i in (2, 3, 4))]
    )
    pooled_df = (
        mix_sources(docs_df, weights | {OTHER_SOURCES: 1})
        .where("in_mix")
        .select("doc_id", "slot")
    )
    assert_rows(pooled_df, [(None, 0), (2, 1), (4, 1)])
    assert has_native_plan(pooled_df)


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    docs_df = make_corpus(spark, {})
    assert_rows(mix_sources(docs_df, {}), [])
    assert_rows(mix_tempered(docs_df), [])
    for weight in (-1, 0.5, 10**6):
        with pytest.raises(ValueError):
            mix_sources(docs_df, {"a": weight})

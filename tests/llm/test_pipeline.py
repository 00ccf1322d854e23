"""Tests for the corpus pipeline stages, using the sample documents plus synthetic rows."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from courtcast.sources.store import Table
from tests.llm.corpus import replace_random_words, random_text, make_partitioned_df
from tests.support import assert_rows, append_rows, read_rows, collect_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def make_document(doc_id, text, source="hot"):
    return doc_id, text, "en", source, None if text is None else len(text)


def test_pipeline_applies_all_stages_and_resumes_on_rerun(
    spark, data_dir, tmp_path, monkeypatch
):
    original = random_text(0, 300)
    synthetic_rows = [
        make_document(-1, f"{random_text(1, 50)} stup1d w0rthless l o s e r and m0r0n"),
        make_document(-2, replace_random_words(random.Random(0), original, 2)),
        make_document(-3, original),
        make_document(-4, original),
        make_document(-5, f"{random_text(2, 50)} ada@example.org"),
        *(make_document(-i, random_text(i, 12)) for i in range(10, 700)),
    ]
    append_rows(
        tmp_path, "labels", read_rows(data_dir, "labels"), "doc_id bigint, toxic int"
    )
    input_dir = append_rows(
        tmp_path, "documents", read_rows(data_dir, "documents") + synthetic_rows, SCHEMA
    )
    pieces = collect_rows(corpus_pipeline.run(spark, input_dir, f"{input_dir}/out"))
    non_toxic, deduplicated, redacted, mixed = (
        {
            row["doc_id"]: row
            for row in collect_rows(Table(spark, f"{input_dir}/out/{name}").read())
        }
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert {row[0] for row in synthetic_rows} - non_toxic.keys() == {-1}
    assert {row[0] for row in synthetic_rows} - deduplicated.keys() == {-1, -2, -3}
    assert non_toxic.keys() > deduplicated.keys() == redacted.keys() > mixed.keys()
    assert tuple(redacted[-5].values()) == make_document(
        -5, f"{random_text(2, 50)} [EMAIL]"
    )
    assert redacted[-4] == non_toxic[-4]
    counts_before, counts_after = (
        Counter(row["source"] for row in stage.values()) for stage in (redacted, mixed)
    )
    assert counts_after.pop("hot") < counts_before.pop("hot") / 2
    assert counts_after.total() > 0.95 * counts_before.total()
    assert {piece["doc_id"] for piece in pieces} == mixed.keys()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(n, None) for n, _ in corpus_pipeline.STAGES]
    )
    assert_rows(corpus_pipeline.run(spark, input_dir, f"{input_dir}/out"), pieces)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, stage):
    edge_cases = [
        (None,) * 5,
        make_document(1, None),
        make_document(2, ""),
        make_document(3, random_text(0, 20_000), None),
    ]
    rows = edge_cases + edge_cases[1:]
    result_df = stage(spark, make_partitioned_df(spark, rows, SCHEMA), data_dir)
    if stage is corpus_pipeline.pack_sequences:
        assert_rows(
            result_df.where("start = 0").select("doc_id"), [row[:1] for row in rows]
        )
    else:
        assert result_df.columns == corpus_pipeline.COLUMNS
        assert_rows(
            result_df,
            edge_cases if stage is corpus_pipeline.drop_near_duplicates else rows,
        )
    assert stage(spark, make_partitioned_df(spark, [], SCHEMA), data_dir).count() == 0

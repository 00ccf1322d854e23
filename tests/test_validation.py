"""Tests for counting correct predictions per candidate model over chunks of held-out rows."""

import numpy as np
import pytest

from courtcast.ml import validation
from courtcast.ml.examples import Examples
from courtcast.ml.selection import Selection, select_forward
from courtcast.ml.validation import CHUNK_ROWS, Folds, HeldOutSet, CandidateModels
from courtcast.operators.batches import aggregate_batches


def make_random_folds(spark, n_rows, n_features):
    examples_df = spark.range(0, n_rows, 1, 1).selectExpr(
        "int(id % 4) AS block",
        "int(id % 8 < 4) AS target",
        f"transform(sequence(1, {n_features}), i -> double(hash(id, i))) AS features",
    )
    examples = Examples(examples_df, tuple(f"x{i}" for i in range(n_features)))
    summary = examples.summarize("block")
    return examples, Folds(summary, "block", summary.bounds)


@pytest.mark.parametrize("labels", [(1,), (0, 2), (0, 1, 2)])
def test_hit_counts_match_naive_scoring_with_ties_and_zero_weights(labels):
    rng = np.random.default_rng(0)
    n_labels = len(labels)
    features, shared_weights, candidate_weights, intercepts = (
        rng.integers(-2, 3, shape).astype(float)
        for shape in [(43, 101), (n_labels, 40, 3), (n_labels, 40, 1), (n_labels, 40)]
    )
    candidate_models = CandidateModels(
        "block",
        1,
        labels,
        np.arange(3),
        shared_weights,
        np.arange(3, 43),
        candidate_weights,
        intercepts,
    )
    scores = (
        shared_weights @ features[:3]
        + candidate_weights * features[3:]
        + intercepts[:, :, None]
    )
    predicted = np.take(labels, scores.argmax(axis=0))
    for label in range(3):
        assert (
            candidate_models.hit_counter(label)(features)
            == (predicted == label).sum(axis=1)
        ).all()


def test_chunks_are_filled_across_batches(spark, configure):
    examples, folds = make_random_folds(spark, 8 * (CHUNK_ROWS + 5), 2)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    chunk_sizes = [
        chunk.n_rows for chunk in HeldOutSet(examples, [folds]).chunks.collect()
    ]
    assert sorted(chunk_sizes) == [5] * 6 + [CHUNK_ROWS] * 6


def test_large_partition_is_processed_in_batches_under_5_mib(spark, monkeypatch):
    examples, folds = make_random_folds(spark, 40_000, 50)
    max_batch_size = {}

    def aggregate_batches_spy(chunks_df, *args):
        max_batch_size.update(
            aggregate_batches(chunks_df, lambda batch: [("bytes", batch.nbytes)], max)
        )
        return aggregate_batches(chunks_df, *args)

    monkeypatch.setattr(validation, "aggregate_batches", aggregate_batches_spy)
    select_forward(examples, [Selection(folds)], n_features=1)
    assert max_batch_size["bytes"] < 5 << 20

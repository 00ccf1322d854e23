"""Cross-validated accuracy of many ridge models in a single pass over the rows.

Fitting needs only moments. Counting correct predictions needs the rows, so the candidates of all
folds are fitted first and then scored together.
"""

import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from courtcast.ml.examples import Examples, Summary, iter_feature_groups
from courtcast.ml.folds import NO_BLOCK
from courtcast.ml.ridge import TIE_TOLERANCE, NormalEquations
from courtcast.operators.batches import FAN_IN, aggregate_batches
from courtcast.operators.scaling import Bounds
from courtcast.session import preferring

# Rows scored per chunk: small enough for the scores of all candidates to fit in the CPU cache.
CHUNK_ROWS = 256
# Limit the Arrow batch size: each row is a whole matrix, and workers hold several batch copies.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
# Epsilon that replaces a zero slope to avoid division by zero. Too small to affect any score.
_FLAT_SLOPE = 1e-150


class CandidateModels(NamedTuple):
    """Candidate models of one fold, as weights on unscaled features.

    The candidates differ only in their last feature. Weights are indexed by label and candidate.
    """

    block_column: str
    block: int
    labels: tuple[int, ...]
    shared: np.ndarray
    shared_weights: np.ndarray
    own: np.ndarray
    own_weights: np.ndarray
    intercepts: np.ndarray

    def hit_counter(self, label: int) -> Callable[[np.ndarray], np.ndarray]:
        """Build a function counting ``label`` predictions per candidate; examples are columns."""
        n_candidates = self.intercepts.shape[1]
        is_known = label in self.labels
        other_labels = [other for other in self.labels if other != label and is_known]
        comparators = [
            self._duel(self.labels.index(label), self.labels.index(other))
            for other in other_labels
        ]

        def count(features: np.ndarray) -> np.ndarray:
            if not comparators:
                return np.full(n_candidates, features.shape[1] * is_known)
            bitmask = reduce(
                np.bitwise_and, (compare(features) for compare in comparators)
            )
            return np.bitwise_count(bitmask).sum(axis=1, dtype=np.int64)

        return count

    def _duel(
        self, label_idx: int, other_idx: int
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Build a function flagging where one label outscores another, a bit per candidate and row.

        The score inequality is solved for each candidate's last feature. One matrix product then
        gives an upper or lower threshold for that feature, and one comparison gives the result.
        """
        # Ties resolve to the smaller label.
        margin = TIE_TOLERANCE if other_idx < label_idx else -TIE_TOLERANCE
        weight_diff = self.shared_weights[other_idx] - self.shared_weights[label_idx]
        offset = margin + self.intercepts[other_idx] - self.intercepts[label_idx]
        slope = (self.own_weights[label_idx] - self.own_weights[other_idx]).sum(axis=1)
        slope[np.abs(slope) < _FLAT_SLOPE] = _FLAT_SLOPE
        order = np.argsort(slope)
        n_negative = np.count_nonzero(slope < 0)
        weights = (np.column_stack([weight_diff, offset]) / slope[:, None])[order]
        inverse_order = np.argsort(order)

        def compare_scores(features: np.ndarray) -> np.ndarray:
            thresholds = weights @ np.vstack(
                [features[self.shared], np.ones(features.shape[1])]
            )
            values = (
                features[self.own[order]]
                if self.own.size
                else np.zeros_like(thresholds)
            )
            mask = np.empty(thresholds.shape, bool)
            np.less(values[:n_negative], thresholds[:n_negative], out=mask[:n_negative])
            np.greater(
                values[n_negative:], thresholds[n_negative:], out=mask[n_negative:]
            )
            return np.packbits(mask, axis=1)[inverse_order]

        return compare_scores


class Folds:
    """Per-fold training sets defined by one block column, over the features in ``bounds``."""

    def __init__(self, summary: Summary, block_column: str, bounds: Bounds):
        members = summary.where(block_column, lambda block: block != NO_BLOCK)
        train_sets = [
            members.below(block_column, block)
            for block in members.values(block_column)[1:]
        ]
        self.block_column = block_column
        self.bounds = bounds
        self.train_rows = [train.total.n_rows for train in train_sets]
        self.tested_rows = (
            members.total.n_rows - self.train_rows[0] if train_sets else 0
        )
        self.equations = [
            NormalEquations(train.total, summary.names, bounds) for train in train_sets
        ]
        self._members = members

    def squared_errors(
        self, subsets: Sequence[Sequence[int]], alpha: float
    ) -> np.ndarray:
        """Compute each candidate's squared error on the test rows using only their moments."""
        subsets = np.array(subsets, dtype=int)
        errors = np.zeros(len(subsets))
        for block, equations in enumerate(self.equations, start=1):
            test_set = self._members.where(
                self.block_column, partial(operator.eq, block)
            )
            held_out = NormalEquations(test_set.total, test_set.names, self.bounds)
            errors += held_out.squared_errors(subsets, *equations.solve(subsets, alpha))
        return errors

    def trials(
        self, subsets: Sequence[Sequence[int]], alpha: float | np.ndarray
    ) -> list[CandidateModels]:
        """Fit ``subsets`` in every fold. They index ``bounds`` and differ only in the last item."""
        subsets = np.array(subsets, dtype=int)
        trials = []
        for fold, equations in enumerate(self.equations):
            labels = np.array(equations.labels)
            weights, intercepts = equations.solve(subsets, alpha)
            weights = weights.transpose(2, 0, 1)[labels] * equations.factor[subsets]
            columns = equations.columns[subsets]
            trial = CandidateModels(
                block_column=self.block_column,
                block=fold + 1,
                labels=equations.labels,
                shared=columns[0, :-1],
                shared_weights=np.ascontiguousarray(weights[:, :, :-1]),
                own=columns[:, -1:].ravel(),
                own_weights=np.ascontiguousarray(weights[:, :, -1:]),
                intercepts=intercepts.T[labels]
                - (weights * equations.low[subsets]).sum(axis=2),
            )
            trials.append(trial)
        return trials


class HeldOutSet:
    """The test rows of all folds, stored as ``chunks``: small matrices that are fast to decode.

    All rows of a chunk have the same blocks and label. A chunk holds only candidate features,
    dictionary-encoded as distinct ``values`` and a short code per cell. Box-score statistics have
    low cardinality, so this takes about a third of the space.
    """

    def __init__(self, examples: Examples, all_folds: Sequence[Folds]):
        block_cols = [folds.block_column for folds in all_folds]
        key_cols = ("target", *block_cols)
        candidates = {name for folds in all_folds for name in folds.bounds}
        feature_indices = [
            i for i, name in enumerate(examples.names) if name in candidates
        ]

        def encode_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            groups = (
                (key, features[:, feature_indices])
                for batch in batches
                for key, features, _ in iter_feature_groups(batch, key_cols)
            )
            for key, chunk in _rechunk_groups(groups):
                row = dict(
                    zip(key_cols, key), n_rows=len(chunk), **_dictionary_encode(chunk.T)
                )
                yield pa.RecordBatch.from_pylist([row])

        test_df = examples.rows.where(" OR ".join(f"{name} > 0" for name in block_cols))
        schema = "".join(f"{name} bigint, " for name in (*key_cols, "n_rows"))
        schema += "values binary, codes binary"
        self.chunks = test_df.select(*key_cols, "features").mapInArrow(
            encode_chunks, schema
        )
        self._place_of = partial(np.searchsorted, feature_indices)
        self._has_many_tasks = self.chunks.rdd.getNumPartitions() > FAN_IN

    def count_hits(self, trials: Sequence[CandidateModels]) -> list[np.ndarray]:
        """Count correct predictions per trial and candidate in one pass over the chunks."""
        trials = [
            trial._replace(
                shared=self._place_of(trial.shared), own=self._place_of(trial.own)
            )
            for trial in trials
        ]
        counters = {}

        def score_batch(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
            for row_idx in range(len(batch)):
                [chunk] = batch.slice(row_idx, 1).to_pylist()
                features = _dictionary_decode(chunk["values"], chunk["codes"]).reshape(
                    -1, chunk["n_rows"]
                )
                if (label := chunk["target"]) not in counters:
                    counters[label] = [trial.hit_counter(label) for trial in trials]
                for trial_idx, trial in enumerate(trials):
                    if chunk[trial.block_column] == trial.block:
                        yield trial_idx, counters[label][trial_idx](features)

        with preferring(
            self.chunks.sparkSession, _SMALL_BATCH_CONF if self.chunks.is_cached else {}
        ):
            n_correct = aggregate_batches(
                self.chunks, score_batch, np.add, self._has_many_tasks
            )
        return [n_correct[trial_idx] for trial_idx in range(len(trials))]


def _rechunk_groups(
    groups: Iterable[tuple[tuple, np.ndarray]],
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Buffer rows per key and yield chunks of ``CHUNK_ROWS``, then flush any partial chunks."""
    buffers = {}
    for key, rows in groups:
        rows = np.vstack([buffers[key], rows]) if key in buffers else rows
        *full_chunks, remainder = np.split(
            rows, range(CHUNK_ROWS, len(rows) + 1, CHUNK_ROWS)
        )
        buffers[key] = remainder.copy()
        yield from ((key, chunk) for chunk in full_chunks)
    yield from (
        (key, remainder) for key, remainder in buffers.items() if len(remainder)
    )


def _dictionary_encode(matrix: np.ndarray) -> dict[str, bytes]:
    encoded = pa.array(matrix.ravel()).dictionary_encode()
    values = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy().astype(np.min_scalar_type(len(values)))
    return {"values": values.tobytes(), "codes": codes.tobytes()}


def _dictionary_decode(values: bytes, codes: bytes) -> np.ndarray:
    dictionary = np.frombuffer(values)
    # Codes are always in range, and "wrap" mode is twice as fast as bounds checking.
    return dictionary.take(
        np.frombuffer(codes, np.min_scalar_type(len(dictionary))), mode="wrap"
    )

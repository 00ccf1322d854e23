"""PII detection with weak supervision: labelers vote on spans, so no manual labels are needed.

Expectation-maximisation jointly learns each labeler's reliability and a logistic span classifier
(Dawid and Skene, 1979; Raykar et al., 2010). Both passes over the texts run in the JVM without
shuffling text. Only vote pattern counts are collected to the driver, and their number is bounded
by the labelers and features, regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.functions.arrays import (
    bind_once,
    double_array_literal,
    prefix_scan,
    string_array_literal,
)
from courtcast.llm.frames import sanitize_text
from courtcast.llm.logistic import Feature, fit_logistic, sigmoid
from courtcast.llm.pii_labelers import (
    PREFILTER_PATTERNS,
    CANDIDATE_FINDERS,
    PII_KINDS,
    LABELERS,
    Finder,
)
from courtcast.llm.spans import find_spans, mask_spans

# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.8
PRIOR_VOTES = 20
# Clip reliabilities so that no labeler is worse than chance or too strong for two others to outvote.
RELIABILITY_RANGE = (0.5, 0.98)
# Prior log odds that a candidate is PII.
PRIOR_LOG_ODDS = -1.0
# L2 penalty per candidate, which keeps the classifier from reinforcing its own predictions.
PENALTY = 0.05

# Features for each kind: the span's length bucket and the character class on either side.
_LENGTH_CLASSES, _NEIGHBOUR_CLASSES = 4, 3
_FEATURES_PER_KIND = _LENGTH_CLASSES + 2 * _NEIGHBOUR_CLASSES


@dataclass(frozen=True)
class SpanModel:
    """Each labeler's accuracy when it does not abstain, and the classifier's feature weights."""

    reliabilities: dict[str, float]
    weights: tuple[float, ...]

    def probability(self, votes: Column, features: Column) -> Column:
        """Return the probability that a candidate with these votes and features is PII."""
        labeler_weights = double_array_literal(
            _log_odds(np.array(list(self.reliabilities.values())))
        )
        feature_weights = double_array_literal(self.weights)
        terms = F.concat(
            F.zip_with(votes, labeler_weights, lambda vote, weight: vote * weight),
            F.transform(features, lambda feature: feature_weights[feature]),
        )
        log_odds = F.aggregate(terms, F.lit(PRIOR_LOG_ODDS), lambda acc, x: acc + x)
        return 1 / (1 + F.exp(-log_odds))


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit a model on the candidate spans in ``text``, or return the prior if there are none."""
    span = F.col("span")
    candidates = docs.select(
        F.explode(_find_candidate_spans(sanitize_text("text"))).alias("span")
    )
    featurized = candidates.select(
        _apply_labelers(span).alias("votes"), _extract_features(span).alias("features")
    )
    pattern_counts = sorted(featurized.groupBy("votes", "features").count().collect())
    return fit_em(
        np.array([votes for votes, _, _ in pattern_counts], int).reshape(
            -1, len(LABELERS)
        ),
        np.array([features for _, features, _ in pattern_counts], int).reshape(-1, 3),
        np.array([count for _, _, count in pattern_counts], float),
    )


def fit_em(
    votes: np.ndarray, features: np.ndarray, counts: np.ndarray, max_iter: int = 50
) -> SpanModel:
    """Run expectation-maximisation on distinct vote and feature rows, weighted by ``counts``."""
    observed_features = np.unique(features)
    penalty = PRIOR_VOTES + PENALTY * counts.sum()
    rows_by_feature = [
        np.flatnonzero((features == feature).any(axis=1))
        for feature in observed_features
    ]
    columns = [
        Feature(rows, np.ones(len(rows)), l2=penalty) for rows in rows_by_feature
    ]
    intercept = np.arange(len(counts)), np.ones(len(counts))
    columns.append(Feature(*intercept, lowest=PRIOR_LOG_ODDS, highest=PRIOR_LOG_ODDS))

    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    posterior = sigmoid(PRIOR_LOG_ODDS + votes @ _log_odds(reliabilities))
    for _ in range(max_iter):
        expected_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        total_votes = counts @ (votes != 0)
        reliabilities = (expected_correct + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            total_votes + PRIOR_VOTES
        )
        reliabilities = reliabilities.clip(*RELIABILITY_RANGE)
        coefficients, log_odds = fit_logistic(columns, posterior, counts, sweeps=8)
        prev_posterior = posterior
        posterior = sigmoid(log_odds + votes @ _log_odds(reliabilities))
        if np.allclose(posterior, prev_posterior, atol=1e-4):
            break
    weights = np.zeros(len(PII_KINDS) * _FEATURES_PER_KIND)
    weights[observed_features] = coefficients[:-1]
    names = [labeler.__name__ for labeler in LABELERS]
    return SpanModel(dict(zip(names, reliabilities.tolist())), tuple(weights.tolist()))


def detect_pii_spans(text: Column, model: SpanModel, threshold: float = 0.5) -> Column:
    """Return PII spans (``start``, ``end``, ``kind``, ``is_base``, ``score``) sorted by start.

    Base spans (valid email addresses, IPv4 addresses, card numbers and international phone
    numbers) are always included. Any other candidate is included if a labeler votes for it, its
    score is at least ``threshold``, and it is not nested in another span.
    """

    def classify_span(span: Column) -> Column:
        def apply_threshold(votes: Column, score: Column) -> Column:
            is_supported = F.array_contains(votes, 1) & (score >= threshold)
            fields = [
                span[name].alias(name) for name in ("start", "end", "kind", "is_base")
            ]
            return F.when(
                span["is_base"] | is_supported, F.struct(*fields, score.alias("score"))
            )

        def score_span(votes: Column) -> Column:
            return bind_once(
                model.probability(votes, _extract_features(span)),
                lambda p: apply_threshold(votes, p),
            )

        return bind_once(_apply_labelers(span), score_span)

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"], -span["end"], ~span["is_base"], span.alias("span")
        )

    def drop_nested_spans(spans: Column) -> Column:
        def filter_by_max_end(running_max_end: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: span["is_base"]
                | (i == 0)
                | (span["end"] > F.get(running_max_end, i - 1)),
            )

        return bind_once(prefix_scan(spans["end"], F.greatest), filter_by_max_end)

    accepted_spans = F.array_compact(
        F.transform(_find_candidate_spans(sanitize_text(text)), classify_span)
    )
    sorted_spans = F.sort_array(F.transform(accepted_spans, with_sort_key))["span"]
    return F.sort_array(bind_once(sorted_spans, drop_nested_spans))


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Run :func:`detect_pii_spans` on each row's full ``text``; return ``doc_id`` and ``spans``.

    If ``model`` is omitted, one is fitted on ``docs``. Null or empty text has no spans. Rows are
    processed independently, so duplicates and null ids are preserved, and empty input returns no
    rows. Text length is unlimited, and other columns are ignored. Spans with the same start are
    sorted by end and then by kind.
    """
    spans = detect_pii_spans(F.col("text"), model or fit_span_model(docs))
    return docs.select("doc_id", spans.alias("spans"))


def redact_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``.

    All rows and other columns are preserved. Text that is null or has no spans is unchanged.
    """
    text = F.col("text")
    spans = detect_pii_spans(text, model or fit_span_model(docs))
    return docs.withColumn("text", mask_spans(text, spans))


def _find_candidate_spans(text: Column) -> Column:
    def run_finder(finder: Finder, prefilter_flags: Column) -> Column:
        def to_candidate(span: Column) -> Column:
            candidate = span.withField("kind", F.lit(finder.kind))
            candidate = candidate.withField("is_base", finder.is_base(span["value"]))
            return F.when(finder.is_plausible(span["value"]), candidate)

        return F.when(
            prefilter_flags[finder.clue],
            F.transform(find_spans(text, finder.pattern), to_candidate),
        )

    def run_all_finders(prefilter_flags: Column) -> Column:
        spans_by_finder = F.array(
            *[run_finder(finder, prefilter_flags) for finder in CANDIDATE_FINDERS]
        )
        return F.array_compact(F.flatten(F.array_compact(spans_by_finder)))

    return bind_once(
        F.struct(
            *[text.rlike(p).alias(name) for name, p in PREFILTER_PATTERNS.items()]
        ),
        run_all_finders,
    )


def _apply_labelers(span: Column) -> Column:
    return F.array(*[labeler(span) for labeler in LABELERS])


def _extract_features(span: Column) -> Column:
    """Return the indices of the span's three active features."""

    def classify_char(char: Column) -> Column:
        return (
            F.when(char.rlike(r"[\p{L}\p{N}]"), 2)
            .when(char.rlike(r"\S"), 1)
            .otherwise(0)
        )

    kind_offset = (
        F.array_position(string_array_literal(PII_KINDS), span["kind"]) - 1
    ) * _FEATURES_PER_KIND
    relative_indices = F.array(
        F.least(F.floor((span["end"] - span["start"]) / 8), F.lit(_LENGTH_CLASSES - 1)),
        _LENGTH_CLASSES + classify_char(F.right(span["before"], F.lit(1))),
        _LENGTH_CLASSES
        + _NEIGHBOUR_CLASSES
        + classify_char(F.left(span["after"], F.lit(1))),
    )
    return F.transform(
        relative_indices, lambda index: (kind_offset + index).cast("int")
    )


def _log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))

"""Toxicity scoring on deobfuscated text, so obfuscated insults score the same as plain ones.

Spark selects *cues*: words and word prefixes that are far more frequent in toxic examples than in
clean ones. A logistic model scores the cues in each passage, and a text takes its highest passage
score, so surrounding clean text cannot dilute an insult.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.llm.deobfuscation import Deobfuscator, count_ngrams, deobfuscate
from courtcast.llm.frames import sanitize_text, settle, select_texts
from courtcast.llm.logistic import Feature, fit_logistic, sigmoid
from courtcast.sources.folders import scratch_scope

THRESHOLD = 0.5
# Sliding window length. Consecutive passages overlap by half.
PASSAGE_CHARS = 2_000
STEM_LETTERS = range(3, 9)
# Minimum ratio of a cue's frequency in toxic examples to its frequency in clean ones.
MIN_LIFT = 3
# Cap cue weights to limit the effect of mislabelled examples.
MAX_WEIGHT = 5.0


@dataclass(frozen=True)
class ToxicityModel:
    """A character n-gram model for deobfuscation, and the classifier's cue weights and bias."""

    grams: Broadcast
    weights: dict[str, float]
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null counts as empty and scores lowest."""

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            deobfuscator = Deobfuscator(self.grams.value)
            matcher = _CueMatcher(self.weights)
            for texts in batches:
                raw_scores = [
                    matcher.weigh(matcher.worst_passage(deobfuscator.restore(t)))
                    for t in texts
                ]
                yield pd.Series(sigmoid(self.bias + np.array(raw_scores)))

        return score(sanitize_text(text))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Build the character n-gram model from all ``docs`` and fit the classifier on labelled ones.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). The classifier is trained on up to
    ``max_examples`` documents, sampled by id hash, using every cue they contain. Null ids and labels
    are ignored, conflicting labels resolve to toxic, and duplicate texts count once. Without toxic
    examples, no score reaches the threshold.
    """
    ngrams = count_ngrams(docs)
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(
        (F.max("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    with scratch_scope():
        texts = select_texts(docs).join(F.broadcast(settle(sampled)), "doc_id")
        texts = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        texts = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
        examples = settle(
            texts.select("toxic", deobfuscate("text", ngrams).alias("text"))
        )
        cue_precision = _choose_cues(examples)
        return ToxicityModel(ngrams, *_fit_cue_weights(examples, cue_precision))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the ``restored`` text and its ``score`` for each row, including duplicates.

    Null texts count as empty, and identical texts score the same. Texts can be any length, other
    columns are ignored, and empty input returns no rows. Unused output columns are not computed.
    """
    text = deobfuscate("text", model.grams).alias("restored")
    return docs.select("doc_id", text, model.score("text").alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, unchanged."""
    return docs.where(model.score("text") < threshold)


class _CueMatcher:
    """Finds weighted cues in deobfuscated text. A cue's leading space anchors it to a word start."""

    def __init__(self, weights: Mapping[str, float]):
        self._weights = weights
        self._automaton = ahocorasick.Automaton()
        for cue in weights:
            self._automaton.add_word(cue, cue)
        self._automaton.make_automaton()

    def weigh(self, counts: Counter) -> float:
        return sum(
            self._weights[cue] * math.log1p(count) for cue, count in counts.items()
        )

    def worst_passage(self, text: str) -> Counter:
        """Return the cue counts of the highest-scoring passage."""
        half_windows = defaultdict(Counter)
        for end, cue in self._automaton.iter(f" {text} ") if self._weights else ():
            half_windows[2 * end // PASSAGE_CHARS][cue] += 1
        passages = (
            counts + half_windows.get(i + 1, Counter())
            for i, counts in half_windows.items()
        )
        return max(passages, key=self.weigh, default=Counter())


def _choose_cues(examples: DataFrame) -> dict[str, float]:
    """Map each cue to its smoothed precision for the toxic class, most informative cues first."""
    class_counts = Counter(dict(examples.groupBy("toxic").count().collect()))

    def generate_cues(word: Column) -> Column:
        padded = F.concat(F.lit(" "), word, F.lit(" "))
        return F.array(padded, *[F.substring(padded, 1, n + 1) for n in STEM_LETTERS])

    words = F.array_distinct(F.split("text", " "))
    cues = F.explode(F.array_distinct(F.flatten(F.transform(words, generate_cues))))
    counts = (
        examples.where("text != ''").select("toxic", cues.alias("cue")).groupBy("cue")
    )
    counts = counts.agg(
        F.expr("sum(toxic) AS toxic"), F.expr("sum(1 - toxic) AS clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    lift = toxic / (clean + 1) * ((class_counts[0] + 1) / max(1, class_counts[1]))
    ranked = counts.where((toxic > 1) & (lift >= MIN_LIFT)).orderBy(
        -toxic * F.log(lift), "cue"
    )
    return dict(ranked.select("cue", toxic / (toxic + clean + 2)).collect())


def _fit_cue_weights(
    examples: DataFrame, cue_precision: dict[str, float]
) -> tuple[dict[str, float], float]:
    """Fit the cue weights and bias on each example's highest-scoring passage."""

    @F.pandas_udf("map<string, int>")
    def count_top_passage_cues(texts: pd.Series) -> pd.Series:
        matcher = _CueMatcher(cue_precision)
        return texts.map(lambda text: dict(matcher.worst_passage(text)))

    passages = examples.select("toxic", count_top_passage_cues("text")).collect()
    # Add a clean example with no cues to keep the bias negative when labels are scarce.
    passages = sorted(
        [(0, []), *((toxic, sorted(counts.items())) for toxic, counts in passages)]
    )
    occurrences = defaultdict(list)
    for row, (_, counts) in enumerate(passages):
        for cue, count in counts:
            occurrences[cue].append((row, cue_precision[cue] * math.log1p(count)))
    # Prefixes of a word that cover the same examples share one weight, so they are penalized once.
    cue_groups = defaultdict(list)
    for cue in filter(occurrences.__contains__, cue_precision):
        cue_groups[cue[: STEM_LETTERS[0] + 1], tuple(occurrences[cue])].append(cue)
    features = [Feature(np.arange(len(passages)), np.ones(len(passages)), l2=0.01)]
    for cues in cue_groups.values():
        rows, values = map(np.array, zip(*occurrences[cues[0]]))
        values *= len(cues)
        features.append(
            Feature(rows, values, l1=0.1, l2=0.01, lowest=0, highest=MAX_WEIGHT)
        )
    bias, *coefficients = fit_logistic(
        features, np.array([toxic for toxic, _ in passages])
    )[0].tolist()
    group_weights = zip(cue_groups.values(), coefficients)
    return {
        cue: weight * cue_precision[cue]
        for cues, weight in group_weights
        if weight
        for cue in cues
    }, bias

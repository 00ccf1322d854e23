"""Secret scanning: a broad regex finds candidates, and a random forest filters out false positives.

The classifier is trained on labelled findings. Its features are a candidate's length, character
transition rates, dictionary word coverage, the words in its document's path, and the surrounding
words. Matching, feature extraction and scoring all run in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.llm.frames import sanitize_text, settle
from courtcast.llm.spans import find_spans, mask_spans
from courtcast.operators.joins import join_lookup
from courtcast.sources.folders import scratch_scope

THRESHOLD = 0.5
# Words that are common in placeholders, identifiers and paths, but not in random keys.
DICTIONARY = """
    access account admin api app application auth bucket build button cache change class client
    cloud code com config content create data database default demo dev dummy enter env error event
    example fake field file form get handler header here home host http image index info input
    insert item key label lib list local log login main manager message model module name new none
    null number object output page pass password path placeholder private prod project public query
    redacted release replace report request response sample secret server service session set
    settings source src static store string system table temp test text the this todo token type
    update user value version view word your
""".split()
# Vocabulary size for context features: the most frequent path words and surrounding words.
CONTEXT_WORDS = 200
NEIGHBOURS = 3

_TOKEN = "[A-Za-z0-9+/_-]"
_KEY_BLOCK = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*+(?:-----END [A-Z ]{0,31}-----)?"
)
_QUOTED_VALUE = r"""(?<=["'])(?<=[=:] ?.)[^\s"']{8,}+(?=["'])"""
_BARE_VALUE = rf"(?<==){_TOKEN}{{8,}}+=*+"
_MIXED_RUN = (
    rf"(?={_TOKEN}{{16}})(?=[A-Za-z+/_-]*+[0-9]|[A-Z]{{20}})(?![0-9-]++\b){_TOKEN}++=*+"
)
_CANDIDATE = (
    rf"(?<!{_TOKEN})(?:{_KEY_BLOCK}|{_QUOTED_VALUE}|{_BARE_VALUE}|{_MIXED_RUN})"
)

# Character transition patterns. Each count is normalized by the candidate's length.
_TRANSITIONS = {
    "letter_digit": "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])",
    "lower_upper": "[a-z](?=[A-Z])",
    "upper_lower": "[A-Z](?=[a-z])",
    "upper_upper": "[A-Z](?=[A-Z])",
    "digit_digit": "[0-9](?=[0-9])",
    "consonant_vowel": "(?i)[b-df-hj-np-tv-z](?=[aeiou])",
    "to_symbol": "[A-Za-z0-9](?=[^A-Za-z0-9])",
    "to_itself": r"(.)(?=\1)",
}
_NUMERIC_FEATURES = ["length", *_TRANSITIONS, "coverage"]


@dataclass(frozen=True)
class SecretModel:
    """A fitted random forest, which can be saved like any ``pyspark.ml`` model, and its dictionary."""

    forest: PipelineModel
    dictionary: Sequence[str]

    def score(self, findings: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols`` and ``score``, the probability that each finding is a secret."""
        predictions = self.forest.transform(
            _extract_features(findings, self.dictionary, keep_cols)
        )
        return predictions.select(
            *keep_cols, vector_to_array(F.col("probability"))[1].alias("score")
        )


def find_candidates(docs: DataFrame, path_col: str = "path") -> DataFrame:
    """Find potential secrets in ``text``: assigned values, long mixed tokens and private key blocks.

    Each finding has ``doc_id``, ``path``, ``start``, ``end``, ``value``, and the text ``before`` and
    ``after`` it. Null or empty texts yield no findings; duplicate rows yield duplicate findings.
    """
    spans = F.inline(find_spans(sanitize_text("text"), _CANDIDATE))
    return docs.select("doc_id", F.col(path_col).alias("path"), spans)


def fit_secret_model(
    findings: DataFrame,
    max_findings: int = 20_000,
    dictionary: Sequence[str] = DICTIONARY,
    n_trees: int = 40,
    seed: int = 0,
) -> SecretModel | None:
    """Train on up to ``max_findings`` findings labelled with ``is_secret``, sampled by hash.

    Unlabelled findings are ignored, other nulls are treated as empty strings, and duplicates count
    once. Returns None unless the sample contains both secrets and false positives.
    """
    columns = ["path", "value", "before", "after", "label"]
    labelled = findings.withColumn("label", F.col("is_secret").cast("int")).dropna(
        subset="label"
    )
    sampled = (
        labelled.select(*columns)
        .distinct()
        .orderBy(F.xxhash64(*columns))
        .limit(max_findings)
    )
    with scratch_scope():
        examples = settle(_extract_features(sampled, dictionary, ["label"]))
        if examples.select("label").distinct().count() < 2:
            return None
        word_counts = (
            examples.select(F.explode("context").alias("word")).groupBy("word").count()
        )
        top_words = (
            word_counts.orderBy(F.desc("count"), "word").limit(CONTEXT_WORDS).collect()
        )
        vocabulary = [row.word for row in top_words] or [""]
        stages = [
            CountVectorizerModel.from_vocabulary(
                vocabulary, "context", "words", binary=True
            ),
            VectorAssembler(
                inputCols=[*_NUMERIC_FEATURES, "words"], outputCol="features"
            ),
            RandomForestClassifier(
                numTrees=n_trees,
                maxDepth=14,
                featureSubsetStrategy="onethird",
                seed=seed,
            ),
        ]
        # Bagging samples by position. Fix partitioning and order for the same model on any cluster.
        row_hash = F.xxhash64(*examples.columns)
        partitioned = examples.repartitionById(
            8, F.hash(row_hash)
        ).sortWithinPartitions(row_hash)
        return SecretModel(Pipeline(stages=stages).fit(partitioned), dictionary)


def scan_secrets(
    docs: DataFrame,
    model: SecretModel | None,
    path_col: str = "path",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``end``, ``score`` and ``is_secret`` for every candidate.

    Matched values are omitted so the result is safe to share. The threshold is inclusive. Without
    a model, no candidate can be ruled out, so all score 1. Each row is scanned independently and
    in full: null or empty texts yield no candidates, a null path contributes no words, and
    duplicates and null ids are preserved. Other columns are ignored, and empty input returns no
    rows.
    """
    candidates = find_candidates(docs, path_col)
    location_cols = ("doc_id", "start", "end")
    if model is None:
        scored = candidates.select(*location_cols, F.lit(1.0).alias("score"))
    else:
        scored = model.score(candidates, *location_cols)
    return scored.withColumn("is_secret", F.col("score") >= threshold)


def redact_secrets(docs: DataFrame, scan_results: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, with detected secrets replaced by ``[SECRET]``."""
    span = F.struct("start", "end", F.lit("secret").alias("kind"))
    spans = (
        scan_results.where("is_secret")
        .groupBy("doc_id")
        .agg(F.collect_set(span).alias("spans"))
    )
    joined = join_lookup(docs.select("doc_id", "text"), spans, ["doc_id"])
    return joined.select(
        "doc_id", mask_spans(F.col("text"), F.sort_array("spans")).alias("text")
    )


def _extract_features(
    findings: DataFrame, dictionary: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    value = sanitize_text("value")
    length = F.greatest(F.length(value), F.lit(1))
    transitions = [
        (F.regexp_count(value, F.lit(pattern)) / length).alias(name)
        for name, pattern in _TRANSITIONS.items()
    ]
    dictionary_pattern = "|".join(
        rf"\Q{word}\E" for word in sorted(dictionary, key=len, reverse=True)
    )
    unmatched_length = F.length(
        F.regexp_replace(value, f"(?i){dictionary_pattern}", "")
    )
    context = F.concat(
        _tagged_words("path"),
        F.slice(F.reverse(_tagged_words("before")), 1, NEIGHBOURS),
        F.slice(_tagged_words("after"), 1, NEIGHBOURS),
    )
    return findings.select(
        *keep_cols,
        length.alias("length"),
        *transitions,
        (1 - unmatched_length / length).alias("coverage"),
        F.array_distinct(context).alias("context"),
    )


def _tagged_words(column: str) -> Column:
    """Split a column into ``column:word`` tokens. ``apiKey`` and ``API_KEY`` each yield two."""
    words = F.regexp_extract_all(
        sanitize_text(column), F.lit(r"\p{Lu}?\p{Ll}++|\p{Lu}++"), 0
    )
    return F.transform(words, lambda word: F.concat(F.lit(f"{column}:"), F.lower(word)))

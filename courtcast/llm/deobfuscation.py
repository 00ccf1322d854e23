"""Deobfuscate leetspeak, spaced-out letters and repeated characters with a noisy-channel model.

An obfuscated word is represented as a lattice: each character has several candidate decodings,
each with a channel cost that reflects how unlikely it is. Viterbi decoding finds the path with the
lowest combined channel and language model cost. The character-level language model is built from
n-gram counts that Spark aggregates over the whole corpus.
"""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.llm.batches import BoundedCache
from courtcast.llm.frames import sanitize_text

# The model's alphabet is a-z, one class for other Latin letters, one for all other letters, and
# the space. This bounds the n-gram table at 29 ** NGRAM_ORDER counts regardless of corpus size.
NGRAM_ORDER = 4
_LETTER_CLASSES = {r"[^a-z \u00df-\u024f]": "#", r"[\u00df-\u024f]": "é"}

# Letters that a digit, a symbol, or a Cyrillic or Greek homoglyph can represent.
SYMBOL_SUBSTITUTIONS = {
    **dict(zip("023456789", "ozeasgtbg")),
    **dict(zip("@$€+(", "asetc")),
    **dict.fromkeys("1!|", "il"),
    "*": "aeiou",
}
HOMOGLYPHS = dict(zip("аеіорсѕух", "aeiopcsyx")) | dict(zip("αεικνορτυ", "aeikvoptu"))

# Channel costs in nats for a substituted letter, an inserted punctuation mark or digit, and a
# repeated character. Obfuscation used systematically in a word costs only HABIT_COST per use.
SUBSTITUTION_COST = 1.5
PUNCTUATION_INSERTION_COST = 3.0
DIGIT_INSERTION_COST = 7.0
REPEATED_CHAR_COST = 7.0
HABIT_COST = 0.2
# A token without letters may be a real number or punctuation. It is decoded as a word only if that
# is more likely than sampling its characters uniformly from digits, or from digits and punctuation.
NUMBER_COST = math.log(10)
PUNCTUATION_COST = math.log(42)

_START_PADDING = " " * (NGRAM_ORDER - 1)
_SYMBOL = re.escape("".join(SYMBOL_SUBSTITUTIONS))
_ISOLATED_CHAR = r"[\w@$!|](?![\w@$])"
# Three or more isolated characters with the same separator between them.
_SPACED_OUT = re.compile(
    rf"""[\s"'(\[“«]({_ISOLATED_CHAR}(\s[-.*/]\s|[-.,*]?\s{{1,4}}){_ISOLATED_CHAR}(?:\2{_ISOLATED_CHAR})++)"""
)
_REPEATED_CHAR = re.compile(r"(.)\1")
_WORD_CORE = re.compile(rf"[\w{_SYMBOL}](?:.*[\w@$])?")
_NUMBER = re.compile(r"[($€+]*\d+(?:[^\d@$!|]+\d+)*\$?")
_WORD_SYMBOL = re.compile(r"[0-9@$]")
# Soft hyphen and zero-width characters.
_INVISIBLE_CHARS = dict.fromkeys([0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF])
_AMBIGUOUS_CHARS = re.compile(
    r"(.)\1|[a-z][{0}]|[{0}][a-z]".format("".join(HOMOGLYPHS))
)


def count_ngrams(docs: DataFrame) -> Broadcast:
    """Count character n-grams over all words in ``text`` and broadcast the language model."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)
    vocabulary = docs.select(F.explode(words).alias("word")).groupBy("word").count()
    padded = F.concat(F.lit(_START_PADDING), "word", F.lit(" "))
    for pattern, symbol in _LETTER_CLASSES.items():
        padded = F.regexp_replace(padded, pattern, symbol)
    ngrams = F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?=(.{{{NGRAM_ORDER}}}))."), 1)
    )
    ngram_counts = (
        vocabulary.select(ngrams.alias("gram"), "count").groupBy("gram").sum("count")
    )
    return docs.sparkSession.sparkContext.broadcast(
        build_ngram_tables(dict(ngram_counts.collect()))
    )


def build_ngram_tables(counts: dict[str, int]) -> tuple[Counter, Counter, Counter]:
    """Return n-gram counts for every order, context totals, and distinct successors per context."""
    grams = Counter()
    totals = Counter()
    successors = Counter()
    for gram, count in counts.items():
        for start in range(NGRAM_ORDER):
            grams[gram[start:]] += count
    for gram, count in grams.items():
        totals[gram[:-1]] += count
        successors[gram[:-1]] += 1
    return grams, totals, successors


def deobfuscate(text: Column | str, grams: Broadcast) -> Column:
    """Apply :meth:`Deobfuscator.restore` to ``text`` using a model from :func:`count_ngrams`."""

    @F.pandas_udf("string")
    def restore(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        deobfuscator = Deobfuscator(grams.value)
        for texts in batches:
            yield texts.map(deobfuscator.restore)

    return restore(sanitize_text(text))


class Deobfuscator:
    """Decodes texts within a single task, caching the result for each distinct word."""

    def __init__(self, tables: tuple[Counter, Counter, Counter]):
        self._words = BoundedCache(
            partial(_decode_word, BoundedCache(partial(_ngram_cost, *tables)))
        )

    def restore(self, text: str) -> str:
        """Return the most likely decoding of ``text`` as space-separated lowercase words."""
        joined = _SPACED_OUT.sub(
            lambda m: " " + m[1].replace(m[2], "_"), " " + text.lower()
        )
        return " ".join(filter(None, map(self._words.__getitem__, joined.split())))


def _ngram_cost(
    grams: Counter, totals: Counter, successors: Counter, gram: str
) -> float:
    """Return the Witten-Bell smoothed negative log probability of an n-gram's last character."""
    for pattern, symbol in _LETTER_CLASSES.items():
        gram = re.sub(pattern, symbol, gram)
    probability = 1 / 29
    for start in reversed(range(NGRAM_ORDER)):
        context = gram[start:-1]
        if n_types := successors[context]:
            probability = (grams[gram[start:]] + n_types * probability) / (
                totals[context] + n_types
            )
    return -math.log(probability)


def _decode_word(costs: BoundedCache, word: str) -> str:
    word = unicodedata.normalize("NFKC", word).lower().rstrip(".,")
    if not word.isalpha():
        if not (core_match := _WORD_CORE.search(word.translate(_INVISIBLE_CHARS))):
            return ""
        word = core_match[0]
        if not any(map(str.isalpha, word)):
            return _decode_letterless_token(costs, word)
    is_unambiguous = word.isalpha() and not _AMBIGUOUS_CHARS.search(word)
    return word if is_unambiguous else _viterbi_decode(_build_lattice(word), costs)


def _decode_letterless_token(costs: BoundedCache, token: str) -> str:
    """Decode a token as a word, or return "" if it is more likely a number or punctuation."""
    char_cost = NUMBER_COST if _NUMBER.fullmatch(token) else PUNCTUATION_COST
    lattice = list(_build_lattice(token))
    baseline_cost = 0.0
    for i, char in enumerate(token):
        if _WORD_SYMBOL.match(char):
            # These symbols are all that spells the word, so none may be treated as an insertion.
            repeat_edges = [("", HABIT_COST)] if i and token[i - 1] == char else []
            lattice[i] = [
                edge for edge in lattice[i] if edge[0].isalpha() or edge in repeat_edges
            ]
        baseline_cost += min(
            cost + char_cost * decoded.isalpha() for decoded, cost in lattice[i]
        )
    return _viterbi_decode(lattice, costs, baseline_cost)


def _build_lattice(word: str) -> Iterator[list[tuple[str, float]]]:
    """Yield each character's candidate decodings (a letter, a space or "") with their costs."""
    is_doubled_throughout = len(_REPEATED_CHAR.findall(word)) > max(2, len(word) / 3)
    for i, char in enumerate(word):
        if char.isalpha():
            candidates = [(char, 0.0)]
        elif char.isdigit():
            candidates = [(" ", DIGIT_INSERTION_COST), ("", DIGIT_INSERTION_COST)]
        else:
            is_separator = char in (
                word[max(0, i - 2) : max(0, i - 1)],
                word[i + 2 : i + 3],
            )
            # A spaced-out match may include the preceding article "a".
            cost = (
                HABIT_COST
                if is_separator and (i, word[0]) != (1, "a")
                else PUNCTUATION_INSERTION_COST
            )
            candidates = [(" ", PUNCTUATION_INSERTION_COST), ("", cost)]
        for letter in SYMBOL_SUBSTITUTIONS.get(char) or HOMOGLYPHS.get(char, ""):
            candidates.append((letter, SUBSTITUTION_COST))
        if i and word[i - 1] == char:
            is_systematic = (
                is_doubled_throughout or char * 3 in word[max(0, i - 2) : i + 2]
            )
            candidates.append(("", HABIT_COST if is_systematic else REPEATED_CHAR_COST))
        yield candidates
    yield [(" ", 0.0)]


def _viterbi_decode(
    lattice: Iterable[list[tuple[str, float]]],
    costs: BoundedCache,
    baseline_cost: float = math.inf,
) -> str:
    """Return the lowest-cost decoding, or "" if none costs less than ``baseline_cost``.

    Each state is a language model context, and each path is a linked list of backpointers.
    """
    paths = {_START_PADDING: (0.0, None)}
    for candidates in lattice:
        next_paths = {}
        for context, (path_cost, path) in paths.items():
            if path_cost >= baseline_cost:
                continue
            for char, cost in candidates:
                state, next_path = context, path
                if char and (char != " " or context != _START_PADDING):
                    cost += costs[context + char]
                    state = _START_PADDING if char == " " else context[1:] + char
                    next_path = (path, char)
                if state not in next_paths or path_cost + cost < next_paths[state][0]:
                    next_paths[state] = path_cost + cost, next_path
        paths = next_paths
    chars, (cost, path) = [], paths.get(_START_PADDING, (math.inf, None))
    if cost >= baseline_cost:
        return ""
    while path:
        path, char = path
        chars.append(char)
    return "".join(reversed(chars)).strip()

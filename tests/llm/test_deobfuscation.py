"""Tests for text deobfuscation. All insults, obfuscated spellings and numbers are synthetic."""

from collections import Counter

import pytest

from courtcast.llm.deobfuscation import Deobfuscator, build_ngram_tables
from tests.llm.corpus import random_text


@pytest.fixture(scope="module")
def restorer():
    words = random_text(0, 10_000).split() + "you are a tool ass boss".split() * 20
    ngram_counts = Counter(
        f"   {word} "[i : i + 4] for word in words for i in range(len(word) + 1)
    )
    return Deobfuscator(build_ngram_tables(ngram_counts))


@pytest.mark.parametrize(
    "token, word",
    [
        *((token, "ass") for token in ["@$$", "@55", "4$$!", '"@$$"', "@ $ $"]),
        *(
            (token, "tool")
            for token in ["7001", "+001", "(7001)", "7.0.0.1", "70\u200b01"]
        ),
        ("80$$", "boss"),
    ],
)
def test_decodes_tokens_without_letters(restorer, token, word):
    assert restorer.restore(f"you {token} are") == f"you {word} are"


@pytest.mark.parametrize(
    "token",
    "42 2031 1000000 3.14159 $19.99 2024-01-15 555-0199 ٤٢ ?! ... --- *** $$$ | _ 🙂".split(),
)
def test_drops_plain_numbers_and_punctuation(restorer, token):
    assert restorer.restore(f"you {token} are") == "you are"

"""Tests for toxicity scoring and deobfuscation, using synthetic insults and obfuscations."""

import random
from functools import partial
from itertools import product
from string import ascii_lowercase

import pytest

from courtcast.llm import deobfuscation, queries, toxicity
from courtcast.llm.batches import BoundedCache
from tests.llm.corpus import random_text, make_partitioned_df, random_words
from tests.support import assert_rows, append_rows, read_rows, collect_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["idiot", "stupid", "loser", "fool"]
NEUTRAL_WORDS = "you are a good well known hello world i see this is the".split()


def example(seed):
    rng = random.Random(seed)
    words = (
        random_words(rng, 20)
        + rng.choices(NEUTRAL_WORDS, k=20)
        + rng.sample(INSULTS, 2) * (seed % 4 == 0)
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    docs = [(i, example(i)) for i in range(400)] + [
        (400, None),
        (None, "no id"),
        (0, example(0)),
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(300)] + [
        (300, None),
        (None, 1),
        (400, 0),
        (0, 0),
    ]
    return toxicity.fit_toxicity(
        make_partitioned_df(spark, docs),
        make_partitioned_df(spark, labels, LABELS_SCHEMA),
        max_examples=280,
    )


def scores(spark, model, texts):
    scored_df = toxicity.score_toxicity(
        make_partitioned_df(spark, enumerate(texts)), model
    )
    return [row.score for row in sorted(scored_df.collect())]


def test_restores_obfuscated_text_and_preserves_plain_words(model):
    cases = {
        "You 1d10t!": "you idiot",
        "$tup1d l0$3r": "stupid loser",
        "he11o w0r1d": "hello world",
        "you are a l o s e r": "you are a loser",
        "i.d.i.o.t and s-t-u-p-i-d": "idiot and stupid",
        "stuuuuupiiid foooool": "stupid fool",
        "st*pid id\u200biot l\u043eser ｆｏｏｌ": "stupid idiot loser fool",
        "A good, well-known fool (2031).": "a good well known fool",
        "?! 42": "",
    }
    deobfuscator = deobfuscation.Deobfuscator(model.grams.value)
    assert {text: deobfuscator.restore(text) for text in cases} == cases


@pytest.mark.parametrize("gap", [" ", "  ", ". ", " - ", "\n", "\xa0", "*", "_"])
def test_restores_evenly_spaced_letters_including_in_quotes_and_brackets(model, gap):
    deobfuscator = deobfuscation.Deobfuscator(model.grams.value)
    for insult, template in product(INSULTS, ["{}", '"{}"', "({})"]):
        assert (
            deobfuscator.restore(f"you {template.format(gap.join(insult))} see")
            == f"you {insult} see"
        )


def test_normalizes_doubled_letters_and_greek_homoglyphs(model):
    deobfuscator = deobfuscation.Deobfuscator(model.grams.value)
    assert (
        deobfuscator.restore("lloosseerr ffooooll \u03b9d\u03b9\u03bft")
        == "loser fool idiot"
    )
    assert deobfuscator.restore("καλημέρα κόσμε") == "καλημέρα κόσμε"


def test_viterbi_finds_minimum_cost_path(model):
    costs = BoundedCache(partial(deobfuscation._ngram_cost, *model.grams.value))
    rng = random.Random(0)

    def evaluate_path(path):
        words = "".join(char for char, _ in path).split()
        ngrams = [
            f"   {word} "[i : i + 4] for word in words for i in range(len(word) + 1)
        ]
        return " ".join(words), sum(cost for _, cost in path) + sum(
            costs[ngram] for ngram in ngrams
        )

    for _ in range(40):
        word = "".join(rng.choices("losd1110$.*", k=5))
        paths = [
            evaluate_path(path) for path in product(*deobfuscation._build_lattice(word))
        ]
        decoded = deobfuscation._viterbi_decode(
            deobfuscation._build_lattice(word), costs
        )
        min_cost = min(cost for _, cost in paths)
        assert min(cost for text, cost in paths if text == decoded) == pytest.approx(
            min_cost
        )


def test_classifies_all_held_out_examples_correctly(spark, model):
    actual_scores = scores(spark, model, map(example, range(1000, 1100)))
    assert [score >= 0.5 for score in actual_scores] == [
        seed % 4 == 0 for seed in range(1000, 1100)
    ]


def test_detects_toxicity_in_obfuscated_and_long_text(spark, model):
    filler = random_text(0, 40_000)
    texts = [
        "stupid idiot",
        "$tuuup1d i d i o t",
        f"{filler} 5tupid idi0t",
        filler,
        "",
        None,
    ]
    plain_score, obfuscated_score, long_text_score, *clean_scores = scores(
        spark, model, [*texts, "a1" * 20_000]
    )
    assert long_text_score >= obfuscated_score == plain_score > 0.5 > max(clean_scores)


def test_learns_rare_insults_alongside_many_common_ones(spark):
    rng = random.Random(0)
    insults = ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(400)]
    doc_insults = insults[:200] * 4 + insults[200:] * 2 + [""] * 2400
    docs = [
        (i, f"{random_text(i, 3)} {insult}") for i, insult in enumerate(doc_insults)
    ]
    labels = [(i, int(insult != "")) for i, insult in enumerate(doc_insults)]
    model = toxicity.fit_toxicity(
        make_partitioned_df(spark, docs),
        make_partitioned_df(spark, labels, LABELS_SCHEMA),
    )
    clean_score, *toxic_scores = scores(
        spark, model, [f"you are a {word}" for word in ["friend", *insults]]
    )
    assert sum(score >= 0.5 for score in toxic_scores) == len(insults)
    assert clean_score < 0.5


def test_drop_toxic_preserves_clean_rows(spark, model):
    clean_rows = [(1, None), (2, ""), (None, "He11o, w0rld")] * 2
    docs_df = make_partitioned_df(spark, [*clean_rows, (3, "stupid fool")])
    assert toxicity.drop_toxic(docs_df, model).columns == docs_df.columns
    assert_rows(
        toxicity.drop_toxic(docs_df, model).select("doc_id", "text"), clean_rows
    )


def test_model_fitted_on_empty_data_predicts_non_toxic(spark):
    model = toxicity.fit_toxicity(
        make_partitioned_df(spark, []), make_partitioned_df(spark, [], LABELS_SCHEMA)
    )
    assert max(scores(spark, model, ["stupid 1d10t", None])) < 0.5
    assert scores(spark, model, []) == []


def test_predicts_held_out_sample_labels_without_leakage(spark, data_dir, tmp_path):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    rows = collect_rows(queries.toxicity_scores(spark, data_dir))
    held_out = [
        row for row in rows if row["held_out"] and labels.get(row["doc_id"]) is not None
    ]
    assert sum(
        row["predicted"] == labels[row["doc_id"]] for row in held_out
    ) > 0.94 * len(held_out)

    flipped_labels = labels | {
        row["doc_id"]: 1 - labels[row["doc_id"]] for row in held_out
    }
    append_rows(tmp_path, "labels", flipped_labels.items(), LABELS_SCHEMA)
    append_rows(
        tmp_path,
        "documents",
        read_rows(data_dir, "documents"),
        "doc_id bigint, text string",
    )
    assert_rows(queries.toxicity_scores(spark, str(tmp_path)), rows)

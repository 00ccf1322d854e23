"""Tests for PII detection and redaction. All PII is synthetic or a published test value."""

import hashlib
import random
import re

import numpy as np
import pytest

from courtcast.llm import pii, queries
from courtcast.llm.pii_labelers import LABELERS
from tests.llm.corpus import has_native_plan, random_text, make_partitioned_df
from tests.support import assert_rows, append_rows, read_rows, collect_rows


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(digits(value)[::-1])
    )
    return 13 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def naive_report(doc_id, text):
    spans = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
    ]
    return (
        doc_id,
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def redact_texts(spark, texts):
    redacted_df = pii.redact_personal_data(
        make_partitioned_df(spark, enumerate(texts))
    ).select("doc_id", "text")
    return [text for _, text in sorted(redacted_df.collect())]


def test_base_spans_match_reference_on_sample_documents(spark, data_dir):
    expected = [
        naive_report(r["doc_id"], r["text"]) for r in read_rows(data_dir, "documents")
    ]
    assert_rows(queries.personal_data_report(spark, data_dir).drop("spans"), expected)


def test_base_spans_match_reference_on_fuzzed_input(spark, tmp_path):
    fragments = (
        "a@b.c x_ @ . .. - + +1 ( ) 0 00255 256 1.2 .3.4 é 🏀 4111111111111111 5550123"
    )
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*fragments.split(), " ", " "], k=14)) for _ in range(1500)
    ]
    rows = list(enumerate([None, "", *texts]))
    input_dir = append_rows(tmp_path, "documents", rows, "doc_id bigint, text string")
    report_df = queries.personal_data_report(spark, input_dir)
    expected = [naive_report(*row) for row in rows]
    assert all(any(row[col_index] for row in expected) for col_index in (1, 2, 3, 4))
    assert_rows(report_df.drop("spans"), expected)
    assert has_native_plan(report_df)


def test_labelers_detect_pii_without_false_positives(spark):
    redactions = {
        "Write to ada.quill@example.org or 192.0.2.7.": "Write to [EMAIL] or [IP].",
        "Call +1 (202) 555-0142 now": "Call [PHONE] now",
        "My phone: (202) 555-0177.": "My phone: [PHONE].",
        "Mail ada [at] example [dot] org": "Mail [EMAIL]",
        "Paid by credit card 4111 1111 1111 1112": "Paid by credit card [CARD]",
        "Dear Zorba Quillfeather, and also Maria Schmidt": "Dear [NAME], and also [NAME]",
        "She lives at 12 Quill Street, Nowhere": "She lives at [ADDRESS], Nowhere",
        "SSN 078-05-1120, born on 1999-12-31": "SSN [SSN], born on [BIRTHDATE]",
        "Pay into GB82 WEST 1234 5698 7654 32 today": "Pay into [IBAN] today",
    }
    non_pii = [
        "The General Public License and Thomas Quill University",
        "Your order 9000111122223334 left on 2031-05-06",
        "Fixed in version 10.400.3.1 of Quiet Harbour",
        "ISBN 978-0-306-40615-7, serial 123-456-7890",
    ]
    assert redact_texts(spark, [*redactions, *non_pii]) == [
        *redactions.values(),
        *non_pii,
    ]


def test_detects_cards_and_phones_adjacent_to_other_numbers(spark):
    redactions = {
        "Use 4111 1111 1111 1111 12/31 here": "Use [CARD] 12/31 here",
        "From 192.0.2.71 5555555555554444 came": "From [IP] [CARD] came",
        "Both 4111111111111111 5555555555554444": "Both [CARD] [CARD]",
        "See +44 20 7946 0958 4111111111111111.": "See [PHONE] [CARD].",
        "See +1 (202) 555-0142 192.0.2.71.": "See [PHONE] [IP].",
    }
    non_pii = ["Counts: 12 4111111111111112 7", "Years 2019 2020 2021 2022 2023 2024"]
    assert redact_texts(spark, [*redactions, *non_pii]) == [
        *redactions.values(),
        *non_pii,
    ]


def test_base_span_prefix_is_not_reported_separately(spark):
    [row] = collect_rows(
        pii.find_personal_data(make_partitioned_df(spark, [(1, "+33 1 99 00 12 34")]))
    )
    assert [(span["end"], span["is_base"]) for span in row["spans"]] == [(17, True)]


def test_em_recovers_labeler_reliabilities_without_labels():
    rng, n = np.random.default_rng(0), 20_000
    true_labels = np.where(rng.random(n) < 0.3, 1, -1)
    reliabilities = np.linspace(0.55, 0.95, len(LABELERS))
    votes = (
        np.where(rng.random((n, len(LABELERS))) < reliabilities, 1, -1)
        * true_labels[:, None]
    )
    votes *= rng.random(votes.shape) < 0.6
    predictive_feature = (true_labels > 0) ^ (rng.random(n) < 0.1)
    model = pii.fit_em(votes, predictive_feature[:, None].astype(int), np.ones(n))
    assert list(model.reliabilities.values()) == pytest.approx(reliabilities, abs=0.03)
    assert model.weights[1] > 0.5 > -0.5 > model.weights[0]


def test_handles_long_character_runs_and_many_spans(spark):
    runs = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "1." * 100_000 + "x",
        "+1" + " " * 300_000,
    ]
    filler = random_text(0, 30_000)
    actual = redact_texts(spark, [*runs, "a@b.co " * 20_000, f"{filler} a@b.co"])
    assert actual[:4] == [*runs[:2], "[IP]." * 25_000 + "x", runs[3]]
    assert actual[4:] == ["[EMAIL] " * 20_000, f"{filler} [EMAIL]"]


def test_handles_nulls_duplicates_and_empty_input(spark):
    docs_df = make_partitioned_df(spark, [(1, None), (2, ""), (None, "a@b.co")] * 2)
    model = pii.fit_span_model(make_partitioned_df(spark, []))
    assert set(model.reliabilities.values()) == {pii.PRIOR_RELIABILITY}
    result_df = pii.redact_personal_data(docs_df, model)
    assert result_df.columns == docs_df.columns
    assert_rows(
        result_df.select("doc_id", "text"), [(1, None), (2, ""), (None, "[EMAIL]")] * 2
    )
    span_counts = [
        len(row["spans"])
        for row in collect_rows(pii.find_personal_data(docs_df, model))
    ]
    assert sorted(span_counts) == [0, 0, 0, 0, 1, 1]

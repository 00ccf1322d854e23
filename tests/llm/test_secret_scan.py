"""Tests for secret scanning. All credentials are synthetic."""

import random
import string

import pytest

from courtcast.llm import secret_scan
from tests.llm.corpus import random_text, make_partitioned_df
from tests.support import assert_rows

FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)
DOCS_SCHEMA = "doc_id bigint, path string, text string"


def random_key(rng):
    alphabet = rng.choice([string.ascii_letters + string.digits, "0123456789abcdef"])
    return "".join(rng.choices(alphabet, k=rng.randint(24, 48)))


def make_findings(seed, n):
    """Yield labeled findings: half secrets, half false positives differing in one feature group."""
    rng = random.Random(seed)
    for i in range(n):
        name = rng.choice(["token", "apiKey", "CLIENT_SECRET"])
        secret = {
            "path": "app/settings.py",
            "before": f'{random_text(i, 2)} {name} = "',
        }
        secret |= {"value": random_key(rng), "after": f'" {random_text(seed + i, 3)}'}
        false_positive_overrides = [
            {"path": "tests/fixtures/keys.py"},
            {"before": f"{random_text(i, 2)} {rng.choice(['commit', 'checksum'])} "},
            {"value": "_".join(rng.sample(secret_scan.DICTIONARY, 5))},
            {"value": rng.choice("x0") * rng.randint(24, 48)},
            {"value": random_key(rng) * 12},
        ]
        yield *(
            secret if i % 2 else secret | rng.choice(false_positive_overrides)
        ).values(), bool(i % 2)


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, None, None, None, False), ("a", "b", "c", "d", None)] * 2
    return secret_scan.fit_secret_model(
        make_partitioned_df(
            spark, [*make_findings(0, 900), *edge_cases], FINDINGS_SCHEMA
        ),
        800,
    )


def test_held_out_accuracy(spark, model):
    predictions = model.score(
        make_partitioned_df(spark, make_findings(10_000, 400), FINDINGS_SCHEMA),
        "is_secret",
    ).collect()
    assert sum(
        is_secret == (score >= 0.5) for is_secret, score in predictions
    ) >= 0.97 * len(predictions)


def test_redacts_secrets_and_ignores_false_positives(spark, model):
    key = random_key(random.Random(1))
    filler = random_text(0, 30_000)
    clean_rows = [
        (2, "app/settings.py", f"see commit {key} for details"),
        (3, "app/settings.py", 'token = "insert_your_api_token_here"'),
        (4, "tests/fixtures/keys.py", f'token = "{key}"'),
        (5, None, "a" * 200_000),
        (6, None, None),
        (7, "", ""),
    ]
    secret_row = None, "app/settings.py", f'{filler} 🏀 token = "{key}"'
    docs_df = make_partitioned_df(
        spark, [secret_row, secret_row, *clean_rows], DOCS_SCHEMA
    )
    findings_df = secret_scan.scan_secrets(docs_df, model)
    expected_labels = [(None, True), (None, True), (2, False), (3, False), (4, False)]
    assert_rows(findings_df.select("doc_id", "is_secret"), expected_labels)
    redacted_rows = [(None, secret_row[2].replace(key, "[SECRET]"))] * 2
    assert_rows(
        secret_scan.redact_secrets(docs_df, findings_df),
        redacted_rows + [row[::2] for row in clean_rows],
    )


def test_finds_each_candidate_type(spark):
    pem_block = (
        "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY-----"
    )
    text = f"{pem_block} pw: 'not real!' pw='m4de-up!' KEY=madeup99 id a1b2c3d4e5f6a7b8c9 {10**20}"
    candidates_df = secret_scan.find_candidates(
        make_partitioned_df(spark, [(1, "", text)], DOCS_SCHEMA)
    ).select("value")
    assert_rows(
        candidates_df, zip([pem_block, "m4de-up!", "madeup99", "a1b2c3d4e5f6a7b8c9"])
    )


def test_flags_all_candidates_when_training_data_lacks_a_class(spark, model):
    assert (
        secret_scan.fit_secret_model(make_partitioned_df(spark, [], FINDINGS_SCHEMA))
        is None
    )
    assert (
        secret_scan.fit_secret_model(
            make_partitioned_df(spark, make_findings(0, 1), FINDINGS_SCHEMA)
        )
        is None
    )
    docs_df = make_partitioned_df(spark, [(1, "", "KEY=madeup99")], DOCS_SCHEMA)
    assert_rows(secret_scan.scan_secrets(docs_df, None), [(1, 4, 12, 1.0, True)])
    assert_rows(
        secret_scan.scan_secrets(make_partitioned_df(spark, [], DOCS_SCHEMA), model), []
    )

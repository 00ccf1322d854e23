"""Tests for license detection. All copyright holders are fictional."""

import hashlib
import textwrap

from courtcast.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    TEXTS,
    build_license_variants,
)
from courtcast.llm.licenses import scan_licenses
from tests.llm.corpus import has_native_plan, random_text, make_partitioned_df
from tests.support import assert_rows


def assert_license_verdicts(spark, cases, catalog_df=None):
    result_df = scan_licenses(
        make_partitioned_df(spark, enumerate(cases)), catalog_df
    ).drop("digest")
    assert_rows(
        result_df,
        [(doc_id, *expected) for doc_id, expected in enumerate(cases.values())],
    )


def test_each_known_variant_matches_only_its_license(spark):
    assert_license_verdicts(
        spark, {text: ([name], "text") for name, text in build_license_variants()}
    )


def test_ignores_formatting_copyright_headers_and_equivalent_wording(spark):
    mit = TEXTS["MIT"]
    bsd = TEXTS["BSD-3-Clause"]
    apache = TEXTS["Apache-2.0"]
    variants = {
        f"The MIT Licence\n\nCopyright (c) 2031 Quill & Co.\n\n{mit}": "MIT",
        mit.upper().replace("SUBLICENSE", "sub-licence").replace('"', "”"): "MIT",
        textwrap.indent(textwrap.fill(mit, 31), " * ").replace("\n", "\r\n"): "MIT",
        mit.replace("above copyright", "above\ncopyright").replace(
            " and ", " & "
        ): "MIT",
        f"# © 2031 Quill\n# All rights reserved.\n{bsd}": "BSD-3-Clause",
        bsd.replace("1.", "(a)").replace("2.", "*"): "BSD-3-Clause",
        bsd.replace("HOLDER OR", "OWNER OR"): "BSD-3-Clause",
        apache.replace("http:", "https:").replace("License", "Licence"): "Apache-2.0",
    }
    assert_license_verdicts(
        spark, {text: ([name], "text") for text, name in variants.items()}
    )


def test_substantive_changes_do_not_match(spark):
    texts = [
        TEXTS["MIT"].replace("without\nrestriction", "with restriction"),
        TEXTS["MIT"] + " The Software shall not be sold.",
        "Licensed under the Apache License, Version 1.1.",
        "Not released under the MIT License.",
    ]
    assert_license_verdicts(spark, dict.fromkeys(texts, ([], None)))


def test_detects_notices_inside_longer_texts(spark):
    long_text = random_text(1, 30_000)
    cases = {
        f"{long_text}\nLicensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "line"),
        "Hi.\nAll rights reserved.\n// SPDX-License-Identifier: MIT": (
            [ALL_RIGHTS_RESERVED, "MIT"],
            "line",
        ),
        "Hello.\n\nReleased under\nthe MIT License.\n\nBye.": (["MIT"], "paragraph"),
    }
    assert_license_verdicts(spark, cases)


def test_custom_catalog_with_ambiguous_and_invalid_entries(spark):
    entries = [
        ("B", "Use it."),
        ("A", "use it"),
        ("C", None),
        ("D", "!"),
        (None, "x"),
    ] * 2
    catalog_df = make_partitioned_df(spark, entries, "license string, text string")
    assert_license_verdicts(
        spark,
        {"USE IT": (["A", "B"], "text"), "": ([], None), "x": ([], None)},
        catalog_df,
    )


def test_handles_nulls_duplicates_and_empty_input(spark):
    result_df = scan_licenses(
        make_partitioned_df(spark, [(1, None), (2, "…"), (None, "A, b!")] * 2)
    )
    empty_digest, ab_digest = (
        hashlib.sha256(text).hexdigest() for text in (b"", b"ab")
    )
    assert_rows(
        result_df,
        [
            (1, empty_digest, [], None),
            (2, empty_digest, [], None),
            (None, ab_digest, [], None),
        ],
    )
    assert has_native_plan(result_df)
    assert_rows(scan_licenses(make_partitioned_df(spark, [])), [])

"""Test every job on small edge-case tables, using tiny slices so that every large team is split."""

import pytest

from tests.cases import NAIVE_REFERENCE_CASES, SQL_REFERENCE_CASES, name_of
from tests.support import assert_rows, run_sql

pytestmark = pytest.mark.usefixtures("tiny_slices")


@pytest.mark.parametrize("job", SQL_REFERENCE_CASES, ids=name_of)
def test_job_matches_sql_reference(spark, odd_dir, job):
    expected = run_sql(odd_dir, SQL_REFERENCE_CASES[job])
    assert expected
    assert_rows(job(spark, odd_dir), expected)


@pytest.mark.parametrize("job", NAIVE_REFERENCE_CASES, ids=name_of)
def test_job_matches_naive_reference(spark, odd_dir, job):
    reference_job, options = NAIVE_REFERENCE_CASES[job]
    expected = list(reference_job(odd_dir, **options))
    assert expected
    assert_rows(job(spark, odd_dir, **options), expected)

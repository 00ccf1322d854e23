"""Tests for scratch table location and cleanup."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from courtcast.session import run_concurrently
from courtcast.sources.folders import (
    LOCAL_FOLDER_VARIABLE,
    materialize,
    scratch_scope,
    get_shared_folder,
)


def get_table_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def make_fake_session(master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_scope_deletes_its_own_tables_unless_retained(spark):
    existing_df = materialize(spark.range(3))
    with scratch_scope():
        with scratch_scope() as retain:
            [temp_df] = run_concurrently(spark, lambda: materialize(existing_df))
            retained_df = retain(materialize(temp_df))
        assert not get_table_folder(temp_df).exists()
        assert retained_df.count() == 3
    assert not get_table_folder(retained_df).exists()
    assert existing_df.count() == 3


def test_shared_folder_is_required_unless_session_is_local(monkeypatch):
    default_conf = {"spark.sql.warehouse.dir": "file:/warehouse"}
    monkeypatch.delenv(LOCAL_FOLDER_VARIABLE, raising=False)
    assert (
        get_shared_folder(make_fake_session("local[2]", default_conf))
        == "file:/warehouse"
    )
    monkeypatch.setenv(LOCAL_FOLDER_VARIABLE, "/scratch/")
    assert get_shared_folder(make_fake_session("local", default_conf)) == "/scratch"
    assert (
        get_shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:/s"})
        )
        == "hdfs:/s"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn", default_conf))

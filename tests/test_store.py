import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from courtcast.sources import folders
from courtcast.sources.files import read_export_files, read_page_files
from courtcast.sources.store import Table
from courtcast.sources.tables import create_small_df
from tests.support import assert_rows

SCHEMA = "value string, id int"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/table", ["id"])


def rows(table, *pairs):
    return create_small_df(table.spark, pairs, SCHEMA)


def test_latest_upsert_wins_before_and_after_compaction(table):
    table.replace(rows(table, ("a", 1), ("b", 2)))
    table.upsert(rows(table, ("c", 2), ("d", 3)))
    table.upsert(rows(table, ("e", 3)))
    expected = [("a", 1), ("c", 2), ("e", 3)]
    assert_rows(Table(table.spark, table.path, ["id"]).read(), expected)
    assert_rows(table.read(matching=rows(table, ("", 2)).select("id")), [("c", 2)])
    with pytest.raises(ValueError, match="with its key"):
        Table(table.spark, table.path).read()
    table.compact()
    assert len(table.folders()) == 1
    assert_rows(table.read(), expected)


def test_insert_new_never_overwrites(table):
    table.insert_new(rows(table, (None, 1)))
    assert_rows(table.insert_new(rows(table, ("x", 1), ("y", 2))), [("y", 2)])
    assert_rows(table.read(), [(None, 1), ("y", 2)])


def test_replayed_batch_is_written_once(table):
    for _ in range(2):
        assert_rows(table.insert_new(rows(table, ("a", 1)), batch_id=0), [("a", 1)])
    assert table.read_before(0) is None
    assert_rows(table.read(), [("a", 1)])


def test_failed_write_preserves_existing_data(spark, table):
    table.replace(rows(table, ("kept", 1)))
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "if(id = 7, raise_error('stop'), 'x') AS value", "int(id)"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert_rows(table.read(), [("kept", 1)])
    table.append(rows(table, ("next", 2)))
    assert_rows(table.read(), [("kept", 1), ("next", 2)])


def test_missing_table_reads_as_empty_only_with_schema(spark, table):
    assert_rows(Table(spark, table.path, schema=SCHEMA).read(), [])
    with pytest.raises(FileNotFoundError):
        table.read()


def test_scratch_tables_are_written_to_shared_folder(spark):
    scratch_df = folders.materialize(spark.range(5))
    assert scratch_df.count() == 5
    shared_folder = folders.get_shared_folder(spark).removeprefix("file:")
    assert all(f"{shared_folder}/" in path for path in scratch_df.inputFiles())


def test_page_files_are_read_whole_and_unchanged(spark, tmp_path):
    pages = {"a (1).html": "é\r\nline\n", "b [x]%20.xhtml": "🏀", "html": "🏀"}
    for name, html in {
        **pages,
        "c.HTML": "no",
        "d.html.tmp": "no",
        "e.csv": "x,y\n1,2",
    }.items():
        (tmp_path / name).write_bytes(html.encode())
    assert_rows(read_page_files(spark, str(tmp_path)).drop("stored_at"), pages.items())
    exports = read_export_files(spark, str(tmp_path)).where(F.isnotnull("exported_at"))
    assert_rows(exports.drop("exported_at"), [("e.csv", "x,y\n1,2")])

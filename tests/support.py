"""Test helpers for reading, writing and comparing small tables."""

import math
import os
import time
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtcast.sources.tables import INPUT_SCHEMAS, create_small_df


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def append_rows(data_dir, table, rows, schema=None, years_old=0):
    """Append rows, given as dicts or tuples, to an input table as one Parquet file."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema or INPUT_SCHEMAS[table]))
    rows = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    path = Path(data_dir, f"{table}.parquet", f"{uuid.uuid4().hex}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema), path)
    _backdate_file(path, years_old)
    return str(data_dir)


def write_raw_files(folder, pages, years_old=0):
    """Write page table rows to a folder as raw files, skipping empty pages."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, _, html in pages:
        if html:
            Path(folder, name).write_bytes(html.encode())
            _backdate_file(Path(folder, name), years_old)


def _backdate_file(path, years):
    timestamp = time.time() - years * 365 * 86_400
    os.utime(path, (timestamp, timestamp))


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in a folder and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.execute(sql)
        names = [column[0] for column in result.description]
        return [dict(zip(names, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame):
    return df.toArrow().to_pylist()


def assert_rows(df: DataFrame, expected, tolerance=1e-8):
    """Assert that the DataFrame has exactly the expected rows (dicts or tuples), in any order."""
    columns = df.columns
    actual = sorted(
        (tuple(row.values()) for row in collect_rows(df)), key=_row_sort_key
    )
    expected = [
        tuple(row[name] for name in columns) if isinstance(row, dict) else tuple(row)
        for row in expected
    ]
    for actual_row, expected_row in zip(actual, sorted(expected, key=_row_sort_key)):
        if actual_row != expected_row and not _is_close(
            actual_row, expected_row, tolerance
        ):
            raise AssertionError(
                f"in columns {columns}\nfound  {actual_row}\nwanted {expected_row}"
            )
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def evaluate_column_function(spark, function, texts):
    """Apply a column function to each input string and return the results."""
    df = create_small_df(spark, [(text,) for text in texts], "text string")
    return [
        row["value"]
        for row in collect_rows(df.select(function(df.text).alias("value")))
    ]


def assert_column_cases(spark, function, expected):
    """Assert that a column function maps each input string to its expected value."""
    for (text, expected_value), actual_value in zip(
        expected.items(),
        evaluate_column_function(spark, function, expected),
        strict=True,
    ):
        assert (
            actual_value == expected_value
        ), f"{text!r} gave {actual_value!r}, not {expected_value!r}"


def get_physical_plan(df: DataFrame):
    """Return the physical plan as text. After an action, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _row_sort_key(row):
    return repr([value for value in row if not isinstance(value, (float, list))])


def _is_close(actual, expected, tolerance):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected

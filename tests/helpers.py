"""Test helpers for reading tables, running DuckDB SQL and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow.parquet as pq


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def read_table_records(data_dir, table):
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def rows(df):
    columns = df.toArrow().columns
    return list(zip(*(column.to_pylist() for column in columns)))


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_rows(df, expected)


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that ``df`` has the expected rows in any order, with floats within ``tolerance``."""
    actual = sorted(rows(df), key=_exact_sort_key)
    expected = sorted(expected, key=_exact_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{str(actual_row)[:500]} is not {str(expected_row)[:500]}"


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_file_mtimes(directory):
    """Return the modification time of every file under ``directory``, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def _exact_sort_key(row):
    def is_exact(value):
        first = value[0] if isinstance(value, list) and value else value
        return not isinstance(first, float | list)

    return repr([value for value in row if is_exact(value)])


def _is_close(actual, expected, tolerance):
    if actual == expected:
        return True
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    is_numeric = isinstance(actual, float) and isinstance(expected, int | float)
    return is_numeric and math.isclose(
        actual, expected, rel_tol=tolerance, abs_tol=tolerance
    )

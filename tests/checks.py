"""Helpers for comparing results and injecting job failures."""

from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pytest

from meterhouse.queries import definitions
from meterhouse.sources.dataset import VersionedFolder


def collect_records(df):
    return df.toArrow().to_pylist()


def collect_by_key(df, key):
    """Collect rows as dictionaries indexed by the ``key`` column, which must be unique."""
    rows = collect_records(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_reference_sql(name, input_dir):
    """Run the reference SQL query ``name`` in DuckDB against the tables in ``input_dir``."""
    statement = definitions.statement(name)
    tables = [
        table for table in Path(input_dir).glob("*.parquet") if table.stem in statement
    ]
    with duckdb.connect() as connection:
        for table in tables:
            # Avoid a view: DuckDB would rely on Parquet statistics, which ignore NaN.
            connection.execute(
                f"CREATE TABLE {table.stem} AS FROM read_parquet(?)", [str(table)]
            )
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order and float rounding errors."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert list(actual_row) == list(expected_row)
        if actual_row != expected_row:
            assert actual_row == {
                column: _approx_if_float(value)
                for column, value in expected_row.items()
            }


def select_columns(rows, *columns):
    return [{column: row[column] for column in columns} for row in rows]


def data_file_mtimes(directory):
    """Map each data file under ``directory`` to its modification time."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


@contextmanager
def crash_before_publishing(dataset_path, times=1_000):
    """Fail writes to paths ending in ``dataset_path`` after their data files are written."""
    original_publish = VersionedFolder.publish
    failures = iter(range(times))

    def failing_publish(self, manifest):
        if self.folder.path.endswith(dataset_path) and next(failures, None) is not None:
            raise OSError("made-up outage")
        original_publish(self, manifest)

    with mock.patch.object(VersionedFolder, "publish", failing_publish):
        yield


def _approx_if_float(value):
    is_float = isinstance(value, float)
    return (
        pytest.approx(value, rel=1e-11, abs=1e-11, nan_ok=True) if is_float else value
    )


def _sort_key(row):
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.8g}" for value in row.values() if isinstance(value, float)
    ]

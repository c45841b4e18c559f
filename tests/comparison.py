"""Helpers for comparing results as multisets of rows, with a floating-point tolerance."""

import importlib
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from signalwatch.catalog import Job
from signalwatch.sources.tables import SCHEMAS, table_path


def get_reference_sql(job: Job) -> str | None:
    """Return a job's reference query, if any, from the ``sql`` module in the job's package."""
    package = job.__module__.rpartition(".")[0]
    return getattr(
        importlib.import_module(f"{package}.sql"), job.__name__.upper(), None
    )


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(table_path(data_dir, table))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}', can_have_nan = true)"
                )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert result.columns == columns
    assert_same_rows(result.collect(), rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} differs from {expected_row}"


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that rounding errors cannot pair the wrong rows."""
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [f"{value:.7e}" for value in row if isinstance(value, float)]

"""Test helpers for order-insensitive row comparison and for running reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from starledger.plans.statements import prepend_view_definitions


def _arrow_to_rows(table: pa.Table) -> list[tuple]:
    def normalize(value):
        if isinstance(value, dt.datetime) and value.tzinfo:
            return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value

    return list(
        zip(
            *[
                [normalize(value) for value in column.to_pylist()]
                for column in table.columns
            ]
        )
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows of ``df`` as tuples, converting timestamps to naive UTC datetimes."""
    return _arrow_to_rows(df.toArrow())


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6f}" for value in row if isinstance(value, float)
    ]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` contains exactly the ``expected`` rows, in any order."""
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"{got} is not {tuple(want)}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows in place of {len(expected_rows)}"


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` on the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        table = connection.sql(sql).to_arrow_table()
    return table.column_names, _arrow_to_rows(table)


def view(name: str, data_dir: str) -> pd.DataFrame:
    """Load a shared SQL view into pandas, as input for a query's Python reference implementation."""
    columns, rows = run_sql(prepend_view_definitions(f"SELECT * FROM {name}"), data_dir)
    # Review times reach the year 2286, which overflows pandas' default nanosecond timestamps.
    timestamp_cols = [
        name for name, value in zip(columns, rows[0]) if isinstance(value, dt.datetime)
    ]
    return pd.DataFrame(rows, columns=columns).astype(
        dict.fromkeys(timestamp_cols, "datetime64[us]")
    )


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, at_least: int = 0
) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert len(rows) >= at_least
    assert df.columns == columns
    assert_rows(df, rows)

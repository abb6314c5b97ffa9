"""Helpers for running DuckDB SQL over a folder of input tables and comparing results as multisets of rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from flatledger.sources.tables import INPUT_SCHEMAS

Result = DataFrame | pa.Table | list[dict]


def run_sql(folder: str, sql: str, **table_overrides: pa.Table) -> pa.Table:
    """Run `sql` in DuckDB, with `table_overrides` replacing the folder's tables of the same names."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS.keys() - table_overrides.keys():
            path = Path(folder, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        for name, table in table_overrides.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def read_table_rows(folder: str, name: str) -> list[dict]:
    return to_records(run_sql(folder, f"FROM {name}"))


def to_records(result: Result) -> list[dict]:
    result = result.toArrow() if isinstance(result, DataFrame) else result
    return result.to_pylist() if isinstance(result, pa.Table) else result


def find_first_difference(actual: Result, expected: Result) -> str:
    """Describe the first difference, or return '' if the results match. Ignores row order and float rounding error."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if (
        isinstance(actual, pa.Table)
        and isinstance(expected, pa.Table)
        and _get_column_types(actual) != _get_column_types(expected)
    ):
        return f"columns {_get_column_types(actual)} instead of {_get_column_types(expected)}"
    actual_rows, expected_rows = (
        sorted(to_records(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        if actual_row.keys() != expected_row.keys() or not all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ):
            return f"{actual_row} instead of {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    return (
        ""
        if len(actual_rows) == len(expected_rows)
        else f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    )


def assert_same_rows(actual: Result, expected: Result) -> None:
    difference = find_first_difference(actual, expected)
    assert not difference, difference


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    rounded_floats = [
        float(f"{value:.7g}") for value in values if isinstance(value, float)
    ]
    return [
        repr(value) for value in values if not isinstance(value, float)
    ], rounded_floats


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected

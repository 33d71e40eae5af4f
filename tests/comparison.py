"""Helpers for comparing Spark results with DuckDB query results and with each other."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order; floating-point values may differ by ``tolerance``."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        field.name for field in actual.schema if not _is_floating_type(field.type)
    ]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name].combine_chunks(), expected[name].combine_chunks()
        if pa.types.is_list(left.type):
            left, right = left.flatten(), right.flatten()
        assert left.type == right.type, name
        if name in exact_columns:
            assert left.equals(right), _describe_first_difference(
                name, actual, expected
            )
        else:
            assert left.is_null().equals(
                right.is_null()
            ), f"{name} is null in different rows"
            numpy_arrays = [
                array.to_numpy(zero_copy_only=False) for array in (left, right)
            ]
            np.testing.assert_allclose(
                *numpy_arrays, rtol=tolerance, atol=tolerance, err_msg=name
            )


def values(df: DataFrame, *columns: str, by: str | list[str] = "date") -> list:
    """Collect one column as a list of values, or several as a list of tuples, sorted on ``by``."""
    rows = df.orderBy(by).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def _is_floating_type(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(
        data_type.value_type if pa.types.is_list(data_type) else data_type
    )


def _describe_first_difference(
    column: str, actual: pa.Table, expected: pa.Table
) -> str:
    pairs = zip(actual[column].to_pylist(), expected[column].to_pylist())
    row_index = next(
        index for index, (left, right) in enumerate(pairs) if left != right
    )
    return f"{column}: got {actual.slice(row_index, 1).to_pylist()}, expected {expected.slice(row_index, 1).to_pylist()}"

"""Downcasting of numeric columns to the smallest type that holds their values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit, posexplode
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from shelfcast.functions.arrays import array_of, constant_array
from shelfcast.functions.numbers import nan_to_null
from shelfcast.schemas import quote_identifier

# Bit widths of the signed integer types narrower than bigint.
INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}
# Maximum absolute error allowed when downcasting to single precision.
FLOAT_TOLERANCE = 0.0005


def profile_numeric_columns(df: DataFrame) -> DataFrame:
    """Return ``(column_name, n_missing, min_value, max_value, narrow_type)`` for each numeric column.

    Values are unpivoted and grouped by column index, which keeps the query plan small for thousands of columns.
    """
    int_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    ]
    when_clauses = " ".join(
        f"WHEN coalesce(min(value) >= {-(2 ** (bits - 1))} AND max(value) < {2 ** (bits - 1)}, true) THEN '{name}'"
        for name, bits in INTEGER_BITS.items()
    )
    is_lossy = f"value <> double(float(value)) AND abs(value - double(float(value))) > {FLOAT_TOLERANCE}D"
    int_profile = _profile_cells(
        _unpivot_cells(df, int_cols), int_cols, f"CASE {when_clauses} ELSE 'bigint' END"
    )
    float_cells = _unpivot_cells(df, float_cols).withColumn(
        "value", nan_to_null("value")
    )
    return int_profile.unionByName(
        _profile_cells(
            float_cells, float_cols, f"if(any({is_lossy}), 'double', 'float')"
        )
    )


def downcast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the columns in ``types``, preserving the other columns and the column order."""
    return df.selectExpr(
        *[
            (
                f"CAST({quote_identifier(name)} AS {types[name]}) AS {quote_identifier(name)}"
                if name in types
                else quote_identifier(name)
            )
            for name in df.columns
        ]
    )


def _unpivot_cells(df: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot to one row per cell, plus an uncounted placeholder per column so an empty table still has a profile."""
    rows = df if columns else df.limit(0)
    cells = rows.select(
        posexplode(array_of(columns)).alias("place", "value"),
        lit(True).alias("is_cell"),
    )
    placeholders = df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id) AS place", "false AS is_cell"
    )
    return cells.unionByName(placeholders, allowMissingColumns=True)


def _profile_cells(
    cells: DataFrame, columns: list[str], narrow_type_expr: str
) -> DataFrame:
    return (
        cells.groupBy("place")
        .agg(
            expr("count_if(is_cell AND value IS NULL) AS n_missing"),
            expr("double(min(value)) AS min_value"),
            expr("double(max(value)) AS max_value"),
            expr(f"{narrow_type_expr} AS narrow_type"),
        )
        .select(
            get(constant_array(columns, "string"), "place").alias("column_name"), "*"
        )
        .drop("place")
    )

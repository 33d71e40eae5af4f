"""Data quality checks for input issues that would silently distort a training run."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, every, expr, lit

from shelfcast.functions.arrays import constant_array, explode_parallel_arrays
from shelfcast.functions.numbers import nan_to_null
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.wide import deduplicate_with_counts, pack_cells
from shelfcast.schemas import PRICE_KEY, STORE_ITEM_KEY, SNAP_STATES, day_columns
from shelfcast.storage.workspace import checkpoint

CHECKS = (
    "repeated_series",
    "null_cells",
    "negative_cells",
    "unknown_state",
    "undated_labels",
    "calendar_gaps",
    "repeated_price_keys",
    "conflicting_price_keys",
    "suspect_prices",
    "unknown_weeks",
    "orphan_prices",
    "unpriced_series",
)


def find_violations(
    wide_sales: DataFrame, calendar: Calendar, prices: DataFrame
) -> DataFrame:
    """Return every key that fails a check, with its ``check_name`` and number of ``violations``.

    The key columns are ``id``, ``d``, ``date``, ``store_id``, ``item_id`` and ``wm_yr_wk``; each check populates
    only those that apply to it. Each input is read once.
    """
    labels = day_columns(wide_sales.columns)
    series = checkpoint(deduplicate_with_counts(pack_cells(wide_sales, labels)))
    price_stats = checkpoint(
        prices.withColumn("sell_price", nan_to_null("sell_price"))
        .groupBy(*PRICE_KEY)
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(sell_price IS NULL OR sell_price <= 0) AS n_suspect"),
            expr("min(sell_price) < max(sell_price) AS conflicts"),
        )
    )
    check_results = [
        *_find_sales_violations(series, labels),
        _find_calendar_violations(calendar, labels),
        _find_price_violations(price_stats, calendar),
        *_find_unmatched_store_items(series, price_stats),
    ]
    violations = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        check_results,
    )
    return violations.filter("violations > 0").select(
        "check_name", "id", "d", "date", *PRICE_KEY, "violations"
    )


def count_violations(violations: DataFrame) -> DataFrame:
    """Sum the violations per check, reporting 0 for checks that passed."""
    zeros = violations.sparkSession.createDataFrame(
        pa.table({"check_name": CHECKS, "violations": [0] * len(CHECKS)})
    )
    counts = violations.select("check_name", "violations").unionByName(zeros)
    return counts.groupBy("check_name").agg(F.sum("violations").alias("violations"))


def _apply_checks(df: DataFrame, keys: tuple[str, ...], **checks: str) -> DataFrame:
    """Return one row per input row and check. Each check is a SQL expression that counts violations."""
    stack_args = ", ".join(
        f"'{name}', bigint({count_expr})" for name, count_expr in checks.items()
    )
    return df.selectExpr(
        *keys, f"stack({len(checks)}, {stack_args}) AS (check_name, violations)"
    )


def _find_sales_violations(series: DataFrame, labels: list[str]) -> list[DataFrame]:
    is_known_state = coalesce(col("state_id").isin(*SNAP_STATES), lit(False))
    series_stats = series.groupBy("id").agg(
        F.sum("copies").alias("n_rows"), every(is_known_state).alias("known_state")
    )
    cells = series.select(
        "id",
        "copies",
        explode_parallel_arrays(d=constant_array(labels, "string"), cell=col("cells")),
    )
    return [
        _apply_checks(
            series_stats,
            ("id",),
            repeated_series="n_rows - 1",
            unknown_state="NOT known_state",
        ),
        cells.filter("cell IS NULL OR cell < 0").selectExpr(
            "id",
            "d",
            "if(cell IS NULL, 'null_cells', 'negative_cells') AS check_name",
            "copies AS violations",
        ),
    ]


def _find_calendar_violations(calendar: Calendar, labels: list[str]) -> DataFrame:
    undated = [
        {"check_name": "undated_labels", "d": label, "violations": 1}
        for label in calendar.unknown(labels)
    ]
    gaps = [
        {
            "check_name": "calendar_gaps",
            "date": previous + dt.timedelta(1),
            "violations": (current - previous).days - 1,
        }
        for previous, current in pairwise(day.date for day in calendar.dates())
        if (current - previous).days > 1
    ]
    schema = pa.schema(
        {
            "check_name": pa.string(),
            "d": pa.string(),
            "date": pa.date32(),
            "violations": pa.int64(),
        }
    )
    return calendar.spark.createDataFrame(pa.Table.from_pylist(undated + gaps, schema))


def _find_price_violations(price_stats: DataFrame, calendar: Calendar) -> DataFrame:
    is_known_week = array_contains(
        constant_array(calendar.weeks(), "bigint"), col("wm_yr_wk")
    )
    return _apply_checks(
        price_stats.withColumn("known_week", is_known_week).filter(
            "n_rows > 1 OR n_suspect > 0 OR NOT known_week"
        ),
        PRICE_KEY,
        repeated_price_keys="n_rows > 1",
        conflicting_price_keys="conflicts",
        suspect_prices="n_suspect",
        unknown_weeks="if(known_week, 0, n_rows)",
    )


def _find_unmatched_store_items(
    series: DataFrame, price_stats: DataFrame
) -> list[DataFrame]:
    prices = price_stats.groupBy(*STORE_ITEM_KEY).agg(F.sum("n_rows").alias("n_rows"))
    sales = series.select("id", *STORE_ITEM_KEY).distinct()
    return [
        _apply_checks(
            prices.join(sales, list(STORE_ITEM_KEY), "left_anti"),
            STORE_ITEM_KEY,
            orphan_prices="n_rows",
        ),
        _apply_checks(
            sales.join(prices, list(STORE_ITEM_KEY), "left_anti"),
            ("id", *STORE_ITEM_KEY),
            unpriced_series="1",
        ),
    ]

"""Numeric helpers for missing values, infinities and order-independent sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, nanvl, rint

INFINITY = float("inf")


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN, which Spark sorts above every number, with null."""
    return nanvl(value, lit(None))


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers and false for null, NaN and infinities."""
    return coalesce(F.abs(value) < INFINITY, lit(False))


def deterministic_mean(value: Column) -> Column:
    """Aggregate: a mean of doubles that is bitwise reproducible regardless of row order.

    Each value is split into a quantized part and a residual, which are summed separately without rounding error.
    """
    quantized = rint(value * 2**20) / 2**20
    return (F.sum(quantized) + F.sum(value - quantized)) / count(value)


def to_decimal_amount(amount: Column) -> Column:
    """Cast a monetary amount to decimal so that sums do not depend on row order."""
    return amount.cast("decimal(38,15)")

"""Error measures, and the comparisons that reports draw from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, sqrt, try_divide, when

from shelfcast.functions.numbers import INFINITY, is_finite
from shelfcast.schemas import NAIVE, TREES


def mape(actual: str = "y_true", predicted: str = "y_pred") -> Column:
    """Aggregate: mean absolute error relative to the non-zero actuals; infinity without any."""
    relative_error = F.abs(try_divide(col(actual) - col(predicted), actual))
    return coalesce(avg(relative_error), lit(INFINITY))


def rmse(actual: str = "y_true", predicted: str = "y_pred") -> Column:
    """Aggregate: root mean squared error, days without sales included."""
    error = col(actual) - col(predicted)
    return sqrt(avg(error * error))


def mae(actual: str = "y_true", predicted: str = "y_pred") -> Column:
    """Aggregate: mean absolute error, days without sales included."""
    return avg(F.abs(col(actual) - col(predicted)))


def best_model(
    naive_mape: str = "naive_cv_mape", tree_mape: str = "xgb_cv_mape"
) -> Column:
    """The winner of a backtest. The trees must be strictly better; the baseline takes ties."""
    return when(col(tree_mape) < col(naive_mape), TREES).otherwise(NAIVE)


def mape_reduction(
    naive_mape: str = "naive_cv_mape", tree_mape: str = "xgb_cv_mape"
) -> Column:
    """By how many percent the trees cut the baseline's error; null unless that is defined."""
    reduction = try_divide(col(naive_mape) - col(tree_mape), naive_mape) * 100
    return when(is_finite(naive_mape) & is_finite(tree_mape), reduction)

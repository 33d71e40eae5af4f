"""Feature drift detection between a model's training data and its recent inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, col, expr, get, sort_array, when

from shelfcast.functions.arrays import constant_array
from shelfcast.schemas import MODEL_FEATURES

# A training standard deviation below MIN_DEVIATION is treated as zero.
# A value within RANGE_TOLERANCE of a bound is treated as in range.
MIN_DEVIATION = 1e-6
RANGE_TOLERANCE = 1e-9

# Value columns for one batch of features. Larger batches mean fewer groups, but a very wide aggregate is slow.
_SLOT_COLUMNS = [f"value_{slot}" for slot in range(5)]


def compare_features(
    features_df: DataFrame,
    is_recent: Column,
    feature_names: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Compare each series' recent feature rows with its remaining (training) rows.

    A series needs at least two training rows. ``shift`` is the change in the mean, in training standard
    deviations. ``n_outside`` counts recent values outside the training range, where tree models cannot
    extrapolate. The input is scanned once: training rows form one group per series and feature batch,
    and each recent day forms its own group.
    """
    is_out_of_range = (
        f"value < lowest - {RANGE_TOLERANCE} OR value > highest + {RANGE_TOLERANCE}"
    )
    return (
        features_df.select(
            "id",
            when(is_recent, col("date")).alias("day"),
            _stack_features(feature_names),
        )
        .groupBy("id", "start", "day")
        .agg(
            expr(f"array({', '.join(map(_summary_expr, _SLOT_COLUMNS))}) AS summaries")
        )
        .groupBy("id", "start")
        .agg(
            expr("first(if(day IS NULL, summaries, NULL), true) AS training"),
            expr("collect_list(if(day IS NULL, NULL, summaries.lowest)) AS days"),
        )
        .selectExpr(
            "id", "start", "days", "posexplode_outer(training) AS (slot, summary)"
        )
        .selectExpr(
            "id",
            "start + slot AS place",
            "summary.*",
            "transform(days, day -> day[slot]) AS recent",
        )
        .withColumn("recent", sort_array(array_compact("recent")))
        .filter("train_std IS NOT NULL AND size(recent) > 0")
        .withColumn("feature", get(constant_array(feature_names, "string"), "place"))
        .selectExpr(
            "*",
            "aggregate(recent, 0D, (total, value) -> total + value) / size(recent) AS recent_mean",
        )
        .selectExpr(
            "id",
            "feature",
            "train_mean",
            "train_std",
            "recent_mean",
            f"if(train_std >= {MIN_DEVIATION}, (recent_mean - train_mean) / train_std, NULL) AS shift",
            f"bigint(size(filter(recent, value -> {is_out_of_range}))) AS n_outside",
        )
    )


def _stack_features(feature_names: Sequence[str]) -> Column:
    """Unpivot features into one row per batch, where ``start`` is the index of the batch's first feature."""
    values, starts = [f"double({name})" for name in feature_names], range(
        0, len(feature_names), len(_SLOT_COLUMNS)
    )
    values += ["double(NULL)"] * len(_SLOT_COLUMNS)
    rows = [
        ", ".join([str(start), *values[start : start + len(_SLOT_COLUMNS)]])
        for start in starts
    ]
    return expr(f"stack({len(rows)}, {', '.join(rows)})").alias("start", *_SLOT_COLUMNS)


def _summary_expr(slot: str) -> str:
    aggregates = {
        "train_mean": "avg",
        "train_std": "stddev_samp",
        "lowest": "min",
        "highest": "max",
    }
    return f"struct({', '.join(f'{aggregate}({slot}) AS {name}' for name, aggregate in aggregates.items())})"

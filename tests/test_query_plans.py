"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from shelfcast.operators.panel import load_one_series
from shelfcast.operators.partitioning import salted_left_join
from shelfcast.operators.running import (
    RunningAggregate,
    running_row_number,
    with_running_aggregates,
)
from shelfcast.plans import baselines, demand, panel, reports, serving
from shelfcast.sources.tables import Tables


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE coalescing, which would merge the shuffle partitions of small test inputs."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def as_on_a_cluster(spark):
    """Use 200 shuffle partitions and disable auto-broadcast so small inputs do not hide shuffles."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def steps_before_first_shuffle(plan: str, column: str) -> list[str]:
    """Return the plan operators between each scan of `column` and the next shuffle."""
    path, stages = [], []
    for line in plan.splitlines():
        depth = len(re.match("[ :+-]*", line)[0])
        path = [
            (node_depth, node) for node_depth, node in path if node_depth < depth
        ] + [(depth, line)]
        if re.search(rf"FileScan parquet \[[^]]*\b{column}#", line):
            stages.append(
                "\n".join(node for _, node in path).rpartition("- Exchange")[2]
            )
    return stages


def plan_after_explode(plan: str) -> str:
    return plan[: plan.index("Generate inline(arrays_zip")]


def largest_partition_share(df) -> float:
    sizes = np.bincount(
        df.select("*", spark_partition_id().alias("task")).toArrow()["task"]
    )
    return sizes.max() / sizes.sum()


@pytest.mark.parametrize(
    "job",
    [
        demand.safety_stock,
        demand.zero_sales_runs,
        demand.price_gap_audit,
    ],
)
def test_daily_rows_are_never_shuffled(spark, sample_dir, explain, job):
    assert "Exchange" not in plan_after_explode(explain(job(spark, sample_dir)))


@pytest.mark.parametrize(
    ("job", "n_columns"),
    [(baselines.backtest_naive, 85), (baselines.walk_forward_folds, 0)],
)
def test_unused_day_columns_are_pruned(spark, sample_dir, explain, job, n_columns):
    schemas = " ".join(
        re.findall("ReadSchema: .*", explain(job(spark, sample_dir), "formatted"))
    )
    assert len(set(re.findall(r"\bd_\d+", schemas))) == n_columns


def test_single_series_filter_is_pushed_down(spark, messy_dir, explain):
    tables = Tables(spark, messy_dir)
    df = load_one_series(
        tables.sales_wide, tables.calendar, tables.weekly_prices, "blank"
    )
    assert "EqualTo(id,blank)" in explain(df, "formatted")


@pytest.mark.parametrize("job", [panel.load_requested_series])
def test_requested_ids_filter_sales_and_prices_before_shuffle(
    spark, sample_dir, explain, as_on_a_cluster, job
):
    plan = explain(job(spark, sample_dir))
    for column in ("d_1", "sell_price"):
        stages = steps_before_first_shuffle(plan, column)
        assert stages and all(
            re.search("BroadcastHashJoin .*LeftSemi", stage) for stage in stages
        )


@pytest.mark.parametrize(
    "job", [serving.score_issued_predictions, serving.compare_issued_models]
)
def test_issued_predictions_join_on_id_and_date_without_salting(
    spark, sample_dir, explain, as_on_a_cluster, job
):
    plan = explain(job(spark, sample_dir))
    assert "_salt" not in plan and re.search(
        r"SortMergeJoin \[id#\d+, date#\d+\]", plan
    )
    assert all("LeftSemi" in stage for stage in steps_before_first_shuffle(plan, "d_1"))


@pytest.mark.parametrize(
    "job", [panel.top_series_per_store, reports.report_leaderboard]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, explain, job):
    assert re.search("WindowGroupLimit .*Partial", explain(job(spark, sample_dir)))


def test_running_aggregates_distribute_skewed_group_and_match_window_functions(
    spark, uncoalesced
):
    df = spark.range(4000).selectExpr(
        "if(id % 10 < 8, NULL, id % 7) AS team", "hash(id) % 50 AS score", "id"
    )
    actual = with_running_aggregates(
        df,
        ["team"],
        [desc("score"), "id"],
        position=running_row_number(),
        total=RunningAggregate(F.sum, col("id")),
        lowest_before=RunningAggregate(F.min, col("id"), include_current=False),
    )
    window_spec = "PARTITION BY team ORDER BY score DESC, id"
    expected = df.selectExpr(
        "*",
        f"row_number() OVER ({window_spec})",
        f"sum(id) OVER ({window_spec})",
        f"min(id) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    )
    assert actual.orderBy("id").collect() == expected.orderBy("id").collect()
    assert largest_partition_share(actual) < 0.5


def test_salted_join_distributes_skewed_key_and_matches_left_join(spark, uncoalesced):
    skewed_df = spark.range(4000).selectExpr(
        "id AS row", "if(id % 10 < 8, 0, nullif(id % 7, 1)) AS key"
    )
    lookup_df = spark.range(5).selectExpr("id AS key", "id * 10 AS value")
    actual = salted_left_join(skewed_df, lookup_df, "key", "row")
    assert (
        actual.orderBy("row").collect()
        == skewed_df.join(lookup_df, "key", "left").orderBy("row").collect()
    )
    assert largest_partition_share(actual) < 0.5

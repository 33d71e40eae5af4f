"""Tests that task size, shuffle volume and training cost stay manageable as tables grow."""

import cProfile
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from shelfcast.config import TreeSettings
from shelfcast.models import boosting, statistics, training
from shelfcast.operators import partitioning
from shelfcast.operators.history import History
from shelfcast.operators.merged import MergedHistory
from shelfcast.operators.outlook import build_forecast_features
from shelfcast.operators.prices import observed_prices, price_spans
from shelfcast.plans import demand, panel
from shelfcast.schemas import MODEL_FEATURES
from shelfcast.sources.tables import REQUEST_TYPES, Tables
from shelfcast.storage import table
from shelfcast.streaming import postings
from tests import small_data as data
from tests.comparison import values
from tests.small_data import FAST_TREE_SETTINGS

N_SERIES = 20
N_DAYS = 300
N_WEEKS = 300
N_POSTED = 300
ROWS_PER_TASK = 250


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    names = [f"item_{i}" for i in range(N_SERIES)]
    posting_keys = [(name, day) for name in names for day in range(1, N_POSTED + 1)]
    return data.write_tables(
        tmp_path_factory.mktemp("scaling"),
        sales_wide=data.sales_table(
            *[data.sales_row(name, range(N_DAYS)) for name in names]
        ),
        day_calendar=data.calendar_table(N_DAYS + 30),
        weekly_prices=data.price_table(
            *[(name, week, 2.0) for name in names for week in range(N_WEEKS)]
        ),
        sales_feed=data.feed_table(
            *[data.posting(i, *key, 1) for i, key in enumerate(posting_keys)]
        ),
        series_requests=data.table(
            REQUEST_TYPES, [(i, name, data.NOON) for i, name in enumerate(names)]
        ),
    )


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_partition_counts(df, key_pattern: str = r"id#\d+") -> list[int]:
    """Return the partition counts of hash shuffles whose keys match `key_pattern`, largest first."""
    return sorted(
        map(
            int,
            re.findall(
                rf"Exchange hashpartitioning\({key_pattern}, (\d+)\)", physical_plan(df)
            ),
        ),
        reverse=True,
    )


def make_training_sets(*sizes: int) -> list[tuple[np.ndarray, np.ndarray]]:
    rng = np.random.default_rng(0)
    feature_matrices = [
        rng.integers(0, 5, (size, len(MODEL_FEATURES))).astype(float) for size in sizes
    ]
    return [
        (features, features[:, -8:].mean(axis=1) + rng.normal(size=len(features)))
        for features in feature_matrices
    ]


def test_save_batch_count_is_capped_for_large_runs(spark, monkeypatch):
    monkeypatch.setattr(training, "_SERIES_PER_TASK", 1)
    monkeypatch.setattr(training, "_WAVES_PER_SAVE", 1)
    names = [f"item_{i}" for i in range(15 * spark.sparkContext.defaultParallelism)]
    history = data.make_history(spark, **dict.fromkeys(names, (1, 2)))
    batches = [
        values(batch.series, "id", by="id")
        for batch in training._iter_save_batches(history, None)
    ]
    assert len(batches) == 10
    assert sorted(name for batch_ids in batches for name in batch_ids) == sorted(names)


def test_split_search_scales_with_bin_count_not_row_count(monkeypatch):
    candidate_counts = []
    original_best_splits = boosting._best_splits

    def spy_best_splits(candidates, *args):
        candidate_counts.append(np.size(candidates[0]))
        return original_best_splits(candidates, *args)

    monkeypatch.setattr(boosting, "_best_splits", spy_best_splits)
    boosting.fit_ensembles(make_training_sets(5000), FAST_TREE_SETTINGS)
    assert max(candidate_counts) <= 4 * 5 * len(MODEL_FEATURES)


def test_deep_trees_reuse_and_reset_histogram_buffer(monkeypatch):
    buffers, original_grow = [], boosting._grow

    def spy_grow(*args):
        buffers.append(args[-2])
        assert buffers[-1] is buffers[0] and not buffers[-1].any()
        return original_grow(*args)

    monkeypatch.setattr(boosting, "_grow", spy_grow)
    boosting.fit_ensembles(make_training_sets(300, 1, 40), TreeSettings(n_estimators=5))
    assert len(buffers) == 5


def test_forecast_features_pack_daily_rows_once_before_shuffle(spark, folder):
    tables = Tables(spark, folder)
    daily_df = data.make_panel(spark, "sales", item_0=range(100), item_1=[4, 5]).filter(
        "sales != 90"
    )
    features_df = build_forecast_features(
        daily_df, tables.sales_wide, tables.weekly_prices, tables.calendar, 2
    )
    assert physical_plan(features_df).count("MapInArrow") == 1
    actual = values(
        features_df, "id", "horizon", "sales", "n_days", "last_sales", by=["id", "date"]
    )
    long_series = [
        ("item_0", horizon, sales, 99, 99)
        for horizon, sales in enumerate([*range(71, 90), *range(91, 100)], -27)
    ]
    short_series = [
        ("item_1", horizon, sales, 2, 5)
        for horizon, sales in enumerate([4, 5, 0, 0], -1)
    ]
    assert actual == [
        *long_series,
        ("item_0", 1, 0, 99, 99),
        ("item_0", 2, 0, 99, 99),
        *short_series,
    ]


def test_statistics_process_series_in_bounded_chunks(spark):
    def summarise_chunk(ids, sales):
        return {"n_series": [len(ids)], "total": [sales.sum()]}

    n_series = 400 * partitioning.series_task_count(spark)
    series = spark.range(n_series).selectExpr(
        "string(id) AS id", "array(1, NULL, 2) AS cells", "2L AS copies"
    )
    chunks = statistics._map_series(
        series, summarise_chunk, "n_series bigint, total double"
    ).collect()
    assert max(chunk.n_series for chunk in chunks) <= 256
    assert sum(chunk.total for chunk in chunks) == 6 * n_series


def test_large_upsert_shuffles_only_candidate_matches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table, "MAX_BROADCAST_KEYS", 10)
    date_expr = "date_add(DATE '2020-01-01', int(id % 100)) AS date"
    base_df = spark.range(10_000).selectExpr(
        "id div 100 AS id", date_expr, "0 AS sales"
    )
    updates_df = spark.range(0, 10_500, 101).selectExpr(
        "int(id div 100) AS id", date_expr, "1 AS sales"
    )
    target = table.Table(spark, str(tmp_path), ["id", "date"]).replace(base_df)
    _, candidates_df, unmatched_df = target._overlap(target.read(), updates_df)
    assert 100 <= candidates_df.count() == 10_000 - unmatched_df.count() < 110
    assert target.matching(updates_df).count() == 100
    merged_df = target.upsert(updates_df.to(base_df.schema)).read()
    assert dict(merged_df.groupBy("sales").count().collect()) == {0: 9900, 1: 104}


def test_upsert_is_exact_with_saturated_key_filter(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table, "MAX_BROADCAST_KEYS", 10)
    monkeypatch.setattr(partitioning, "_FILTER_WORDS", 1)
    target = table.Table(spark, str(tmp_path), ["id"]).replace(
        spark.range(1000).selectExpr("id", "0 AS sales")
    )
    target.upsert(spark.range(970, 1010).selectExpr("id", "1 AS sales"))
    assert values(target.read(), "sales", by="id") == [0] * 970 + [1] * 40


def test_feed_panel_partitions_scale_with_posting_count_at_every_stage(spark, folder):
    df = panel.build_feed_panel(spark, folder)
    by_day, by_price = shuffle_partition_counts(
        df, r"id#\d+, date#\d+"
    ), shuffle_partition_counts(df, "store_id.*wm_yr_wk.*")
    assert by_day and by_price
    assert (
        min(*by_day, *by_price, *shuffle_partition_counts(df)[:3])
        >= N_SERIES * N_POSTED / ROWS_PER_TASK
    )


def test_zero_sales_runs_partitions_scale_with_day_count(spark, folder):
    assert (
        shuffle_partition_counts(demand.zero_sales_runs(spark, folder))[0]
        >= N_SERIES * N_DAYS / ROWS_PER_TASK
    )


def test_series_selection_partitions_scale_with_day_count(spark, folder):
    tables = Tables(spark, folder)
    selected_history = (
        tables.history().only(tables.sales_wide).with_prices(tables.weekly_prices)
    )
    assert (
        shuffle_partition_counts(selected_history.features())[0]
        >= N_SERIES * N_DAYS / ROWS_PER_TASK
    )


def test_feature_refresh_partitions_scale_with_day_and_posting_counts(spark, folder):
    tables = Tables(spark, folder)
    refreshed_df = MergedHistory.of(
        tables.history(), tables.sales_feed
    ).touched_features()
    assert (
        shuffle_partition_counts(refreshed_df)[0]
        >= N_SERIES * (N_DAYS + N_POSTED) / ROWS_PER_TASK
    )


def test_weekly_sales_partitions_scale_with_price_count(spark, folder):
    df = demand.weekly_hierarchy_sales(spark, folder)
    assert (
        min(shuffle_partition_counts(df, "store_id.*"))
        >= N_SERIES * N_WEEKS / ROWS_PER_TASK
    )


def test_leaf_values_are_computed_in_one_pass_per_tree(monkeypatch):
    rows_per_pass, original_bincount = [], np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args: rows_per_pass.append(len(args[0])) or original_bincount(*args),
    )
    boosting.fit_ensembles(make_training_sets(300, 40), FAST_TREE_SETTINGS)
    assert rows_per_pass == [340] * FAST_TREE_SETTINGS.n_estimators


@pytest.mark.parametrize(("rows_per_task", "most_waves"), [(1000, 4), (10, 8)])
def test_large_save_batch_increases_task_size_up_to_row_limit(
    spark, monkeypatch, rows_per_task, most_waves
):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(training, "_SERIES_PER_TASK", 1)
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(partitioning, "_parallelism", lambda _: cores)
    history = data.make_history(
        spark, **{f"item_{i}": (1, 2) for i in range(40 * cores)}
    )
    assert [
        batch.even_tasks for batch in training._iter_save_batches(history, 40 * cores)
    ] == [most_waves * cores]


def assert_series_are_sorted_in_small_tasks(df) -> None:
    subplan = (
        physical_plan(df)
        .partition("Generate inline(arrays_zip")[2]
        .partition("FileScan")[0]
    )
    assert "Sort" not in subplan.rpartition("Exchange")[2]
    counts = re.findall(r"Exchange hashpartitioning\(id#\d+, (\d+)\)", subplan)
    assert min(map(int, counts)) >= N_SERIES * N_DAYS / ROWS_PER_TASK


def test_heavily_duplicated_row_is_partially_aggregated_before_shuffle(spark, folder):
    tables = Tables(spark, folder)
    skewed_df = tables.sales_wide.selectExpr(
        "*", "explode(sequence(1, if(id = 'item_0', 1001, 1)))"
    )
    series = History.from_wide(skewed_df, tables.calendar, last_days=3).series
    assert "partial_count" in physical_plan(series).rpartition("Exchange")[2]
    assert values(series, "copies", by="id") == [1001] + [1] * (N_SERIES - 1)


def test_price_spans_run_length_encode_prices_and_preserve_gaps(spark):
    weekly = {0: 2.0, 1: 2.0, 2: 2.0, 4: 2.0, 5: 3.0, 6: 3.0, 7: 2.0}
    prices = spark.createDataFrame(
        data.price_table(*[("item_0", week, price) for week, price in weekly.items()])
    )
    row = price_spans(prices, range(8)).withColumn("own", observed_prices()).first()
    assert row.price_spans == [(0, 3, 2.0), (4, 5, 2.0), (5, 7, 3.0), (7, 8, 2.0)]
    assert row.own == [weekly.get(week) for week in range(8)]


def test_binning_adds_at_most_one_numpy_call_per_extra_feature():
    def count_numpy_calls(features: np.ndarray) -> int:
        with cProfile.Profile() as profile:
            bins, widths, thresholds = boosting._bin_inputs(features, 256)
        assert (bins == features.T).all() and (widths == 5).all()
        assert thresholds.tolist() == [0.5, 1.5, 2.5, 3.5, 0] * features.shape[1]
        return sum(
            entry.callcount
            for entry in profile.getstats()
            if "numpy" in str(entry.code)
        )

    ((features, _),) = make_training_sets(200)
    assert count_numpy_calls(features[:, :1]) + len(MODEL_FEATURES) > count_numpy_calls(
        features
    )


@pytest.mark.parametrize(("room", "n_shuffles"), [(300, 1), (299, 2)])
def test_large_batch_price_join_shuffles_once_unless_skewed(
    spark, monkeypatch, room, n_shuffles
):
    monkeypatch.setattr(postings, "MAX_BROADCAST_KEYS", 10)
    monkeypatch.setattr(postings, "ROWS_PER_TASK", room)
    key_exprs = "id % 2 AS store_id", "id % 20 AS item_id"
    batch_df = spark.range(6000).selectExpr(
        *key_exprs, "id % 3 AS date", "0 AS week_place", "2 AS sales"
    )
    daily_df = postings._aggregate_daily_with_prices(
        batch_df, spark.range(19).selectExpr(*key_exprs, "id AS price")
    )
    assert physical_plan(daily_df).partition("Range")[0].count("Exchange") == n_shuffles
    assert (
        min(shuffle_partition_counts(daily_df, r"store_id#\w+, item_id#\w+"))
        >= 6000 / ROWS_PER_TASK
    )
    actual = values(daily_df, "units", "n_postings", "price", by=["item_id", "date"])
    assert actual == [
        (200, 100, price) for price in [*range(19), None] for _ in range(3)
    ]


def test_zero_sales_runs_shuffles_once_and_sorts_in_small_tasks(spark, folder):
    df = demand.zero_sales_runs(spark, folder)
    assert_series_are_sorted_in_small_tasks(df)
    assert physical_plan(df).count("Exchange") == 1


N_LARGE, MAX_STREAMED_TASKS = 200, 200


def make_large_sales_table(*extra_indices: int):
    """Build a sales table where series n sells n + 1 units a day, then nothing in the last 10 days."""
    indices = [*range(N_LARGE), *extra_indices]
    return data.sales_table(
        *[
            data.sales_row(f"item_{n}", [n + 1] * (N_DAYS - 10) + [0] * 10)
            for n in indices
        ]
    )


def test_large_row_group_is_shuffled_to_few_partitions_then_exploded_in_many(
    spark, tmp_path
):
    folder = data.write_tables(
        tmp_path,
        sales_wide=make_large_sales_table(0),
        day_calendar=data.calendar_table(N_DAYS),
    )
    df = demand.zero_sales_runs(spark, folder)
    counts = [
        int(count)
        for count in re.findall(
            r"Exchange hashpartitioning\(id#\d+, (\d+)\)", physical_plan(df)
        )
    ]
    assert (
        counts[-1] <= MAX_STREAMED_TASKS < N_LARGE * N_DAYS / ROWS_PER_TASK <= counts[0]
    )
    expected_run = data.date_for_day(N_DAYS - 9), data.date_for_day(N_DAYS), 10, True
    assert sorted(df.collect()) == sorted(
        (f"item_{n}", *expected_run, n + 1 if n else 2) for n in range(N_LARGE)
    )


def test_large_table_in_small_files_is_shuffled_once(spark, tmp_path):
    sales = make_large_sales_table()
    sales_dir = tmp_path / "sales_wide.parquet"
    data.write_tables(
        sales_dir,
        **{
            f"part_{offset}": sales.slice(offset, 25)
            for offset in range(0, N_LARGE, 25)
        },
    )
    folder = data.write_tables(tmp_path, day_calendar=data.calendar_table(N_DAYS))
    spark.conf.set("spark.sql.files.minPartitionNum", "8")
    try:
        (n_partitions,) = shuffle_partition_counts(
            demand.zero_sales_runs(spark, folder)
        )
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert n_partitions >= N_LARGE * N_DAYS / ROWS_PER_TASK


@pytest.mark.parametrize("without_id", [2, 1001])
def test_duplicate_counts_are_correct_with_skewed_ids(spark, without_id):
    copies = {None: without_id, "few": 3, "many": 1002, "one": 1}
    sales = data.sales_table(
        *[
            data.sales_row(name, [1, None])
            for name, n in copies.items()
            for _ in range(n)
        ]
    )
    series = History.from_wide(
        spark.createDataFrame(sales), data.make_calendar(spark, 2)
    ).series
    assert values(series, "id", "cells", "copies", by="id") == [
        (name, [1, None], n) for name, n in copies.items()
    ]


def test_conflicting_row_among_many_duplicates_raises(spark):
    sales = data.sales_table(
        *[data.sales_row("many", [1, 2])] * 1001, data.sales_row("many", [1, 3])
    )
    with pytest.raises(PySparkException, match="share an id but differ: many"):
        History.from_wide(
            spark.createDataFrame(sales), data.make_calendar(spark, 2)
        ).daily().collect()

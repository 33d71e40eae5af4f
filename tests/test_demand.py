"""Tests for demand classification, smoothing, clustering and sketches against hand-computed and brute-force results."""

import itertools
import math

import numpy as np
import pytest

from shelfcast.models.clustering import cluster_profiles
from shelfcast.models.statistics import ALPHAS, GAMMAS
from shelfcast.operators import sketches
from shelfcast.operators.demand import classify_demand, compute_safety_stock
from shelfcast.plans import demand, sql
from shelfcast.plans.baselines import fit_exponential_smoothing
from tests import small_data as data
from tests.comparison import run_sql, values


def assert_near_rank(value: float, sorted_values: np.ndarray, quantile: float) -> None:
    """Assert that ``value`` occurs within a rank error of 0.2% (plus one position) of ``quantile``."""
    min_rank = sorted_values.searchsorted(value - 1e-6) + 1
    max_rank = sorted_values.searchsorted(value + 1e-6, "right")
    tolerance = 0.002 * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_demand_classification_thresholds_are_inclusive(spark):
    history = data.make_history(
        spark,
        erratic=[0] * 31 + [3, 17],
        intermittent=[1] * 25 + [0] * 8,
        lumpy=[3, 17] + [-1] * 31,
        no_demand=[0] * 33,
        smooth=[0] + [1] * 25 + [0] * 7,
    )
    classified_df = classify_demand(history.daily("day"))
    assert values(classified_df, "pattern", by="id") == values(
        classified_df, "id", by="id"
    )


def test_reorder_point_meets_service_level_exactly(spark):
    daily_df = data.make_history(spark, a=[0, -4, *range(1, 21)]).daily()
    assert compute_safety_stock(daily_df, lead_days=1).first()[1:] == (
        20,
        10.5,
        19,
        8.5,
        1,
    )


def reference_smoothing(
    observations: list, alpha: float, gamma: float
) -> tuple[float, float]:
    level = observations[0][1]
    seasonal = [0.0] * 7
    sse = 0.0
    for date, sales in observations[1:]:
        error = sales - level - seasonal[date.weekday()]
        level += alpha * error
        seasonal[date.weekday()] += gamma * error
        sse += error**2
    return sse, 7 * level + sum(seasonal)


@pytest.mark.parametrize("data_set", ["sample_dir", "messy_dir"])
def test_exponential_smoothing_matches_reference(spark, request, data_set):
    data_dir = request.getfixturevalue(data_set)
    expected = {}
    for series_id, series_pdf in (
        run_sql(sql.load_statement("daily_sales"), data_dir)
        .to_pandas()
        .sort_values("date")
        .groupby("id")
    ):
        observations = list(zip(series_pdf["date"], series_pdf["sales"]))
        fits = {
            params: reference_smoothing(observations, *params)
            for params in itertools.product(ALPHAS, GAMMAS)
        }
        min_sse = min(sse for sse, _ in fits.values())
        best_params = min(
            params for params, (sse, _) in fits.items() if sse <= min_sse * (1 + 1e-9)
        )
        sse, next_week_forecast = fits[best_params]
        expected[series_id] = pytest.approx(
            (
                *best_params,
                math.sqrt(sse / (len(observations) - 1)),
                next_week_forecast,
            ),
            rel=1e-12,
            abs=1e-9,
        )
    assert {
        row.id: row[1:] for row in fit_exponential_smoothing(spark, data_dir).collect()
    } == expected


def test_weekday_clusters_converge_and_explain_most_variance(spark, larger_sample_dir):
    result_pdf = (
        demand.cluster_weekly_shapes(spark, larger_sample_dir)
        .toArrow()
        .to_pandas()
        .sort_values("id")
    )
    daily_pdf = run_sql(
        sql.load_statement("daily_sales"), larger_sample_dir
    ).to_pandas()
    weekday_totals = daily_pdf.pivot_table(
        "sales", "id", daily_pdf["date"].map(lambda date: date.weekday()), "sum"
    ).to_numpy()
    weekday_totals = weekday_totals[weekday_totals.sum(axis=1) >= 500]
    profiles = np.stack(result_pdf["shape"])
    labels = result_pdf["cluster"].to_numpy() - 1
    np.testing.assert_allclose(
        profiles, weekday_totals / weekday_totals.sum(axis=1, keepdims=True)
    )
    assert set(labels) == {0, 1, 2, 3}
    distances = np.stack(
        [
            np.linalg.norm(profiles - profiles[labels == k].mean(axis=0), axis=1)
            for k in range(4)
        ],
        axis=1,
    )
    np.testing.assert_allclose(
        result_pdf["distance"],
        distances[np.arange(len(result_pdf)), labels],
        atol=1e-12,
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (result_pdf["distance"] ** 2).sum() <= (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum() / 2


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark):
    monday, sunday = np.eye(7)[[0, 6]].tolist()
    profiles_df = spark.createDataFrame(
        [("a", sunday), ("b", monday), ("c", sunday)], "id string, shape array<double>"
    )
    assert values(cluster_profiles(profiles_df), "cluster", "distance", by="id") == [
        (1, 0),
        (2, 0),
        (1, 0),
    ]


@pytest.mark.parametrize("data_set", ["larger_sample_dir", "messy_dir"])
def test_approx_sales_quantiles_are_within_rank_tolerance(spark, request, data_set):
    data_dir = request.getfixturevalue(data_set)
    daily_pdf = (
        run_sql(sql.load_statement("daily_sales"), data_dir)
        .to_pandas()
        .query("sales > 0")
        .fillna({"cat_id": "unknown"})
    )
    sales_by_group = {
        key: np.sort(sales)
        for key, sales in daily_pdf.groupby(["store_id", "cat_id"])["sales"]
    }
    rows = demand.approx_sales_quantiles(spark, data_dir).collect()
    assert len(rows) == 3 * len(sales_by_group)
    for row in rows:
        assert row.n == len(sales_by_group[row[:2]])
        assert_near_rank(row.value, sales_by_group[row[:2]], row.percent / 100)


def test_approx_distinct_count_is_exact_at_low_cardinality(spark, messy_dir):
    exact_count_sql = """
        SELECT coalesce(store_id, 'all'), store_id IS NULL, coalesce(wm_yr_wk::VARCHAR, 'all'), count(DISTINCT item_id)
        FROM sales_feed JOIN day_calendar USING (d)
        WHERE sales > 0 AND store_id IS NOT NULL AND item_id IS NOT NULL
        GROUP BY CUBE (store_id, wm_yr_wk)
    """
    expected = zip(*run_sql(exact_count_sql, messy_dir).to_pydict().values())
    assert sorted(demand.approx_selling_items(spark, messy_dir).collect()) == sorted(
        expected
    )


def test_merged_sketches_deduplicate_items_across_stores_and_weeks(spark):
    feed_df = spark.range(200_000).selectExpr(
        "string(id div 100000) AS store_id",
        "string(id % 25001) AS item_id",
        "if(id % 2 = 0, 'd_1', 'd_8') AS d",
        "1 AS sales",
    )
    counts_df = sketches.count_selling_items(
        sketches.sketch_selling_items(feed_df, data.make_calendar(spark, 8))
    )
    assert [row.n_items for row in counts_df.collect()] == pytest.approx(
        [25_001] * 9, rel=0.03
    )

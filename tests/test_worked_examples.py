"""Tests against hand-computed results, to catch bugs shared by a job and its SQL equivalent."""

import datetime as dt
import math

import pytest
from pytest import approx

from shelfcast.plans import baselines, demand, registry, reports, serving
from shelfcast.schemas import CALENDAR_TYPES
from shelfcast.sources.tables import (
    FOLD_PLAN_TYPES,
    PREDICTION_LOG_TABLE,
    PREDICTION_LOG_TYPES,
    REQUEST_TYPES,
)
from shelfcast.storage.table import Outputs
from tests import small_data as data
from tests.comparison import assert_same_rows, values
from tests.small_data import (
    NOON,
    date_for_day,
    metadata_file,
    pointer_file,
    posting,
    report_line,
    sales_row,
)

# Minimum history for one fold: a warm-up period, 181 training days, then 28 test days starting on day 210.
TRAIN_END = 209


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given sales rows and tables, defaulting to a basic calendar and no prices or postings."""

    def run_job(job, *sales, **tables):
        defaults = {
            "day_calendar": data.calendar_table(300),
            "weekly_prices": data.price_table(),
        }
        defaults |= {"sales_feed": data.feed_table()} | (
            {"sales_wide": data.sales_table(*sales)} if sales else {}
        )
        return sorted(
            map(
                tuple,
                job(spark, data.write_tables(tmp_path, **defaults | tables)).collect(),
            ),
            key=str,
        )

    return run_job


def prediction_log(*windows):
    """Build a prediction log from (series ID, model, last training day, predictions, issue hour offset) tuples."""
    rows = [
        (
            series_id,
            model,
            date_for_day(cutoff),
            date_for_day(cutoff + horizon),
            y_pred,
            NOON + dt.timedelta(hours=hour),
        )
        for series_id, model, cutoff, predictions, hour in windows
        for horizon, y_pred in enumerate(predictions, 1)
    ]
    return {
        PREDICTION_LOG_TABLE: data.table(
            PREDICTION_LOG_TYPES, [(n, *row) for n, row in enumerate(rows)]
        )
    }


def test_demand_rates_ignore_days_before_launch(run):
    sales = {
        "late": [0] * 280 + [5] * 20,
        "never": [0] * 300,
        "rare": [0] * 288 + [10, 0, 0, 0, 20] + [0] * 7,
    }
    assert run(
        demand.estimate_intermittent_demand,
        *[sales_row(*series) for series in sales.items()],
    ) == [
        ("late", 20, approx(5), approx(1), approx(4.75)),
        ("never", 0, None, None, 0),
        ("rare", 2, approx(11), approx(5.8), approx(0.95 * 11 / 5.8)),
    ]


def test_shorter_reissue_replaces_window_and_window_without_actuals_is_retained(run):
    log = prediction_log(
        ("a", "xgb", 5, [99.0] * 4, 0),
        ("a", "xgb", 5, [12.0, math.nan], 1),
        ("a", "xgb", 40, [1.0] * 2, 0),
    )
    assert run(serving.score_issued_predictions, sales_row("a", [10] * 40), **log) == [
        ("a", "xgb", date_for_day(5), 1, 0.2, 2, 2),
        ("a", "xgb", date_for_day(40), 0, None, None, None),
    ]


def test_issued_models_are_compared_only_on_common_windows(run):
    log = prediction_log(
        ("a", "naive", 1, [15.0] * 28, 0),
        ("a", "xgb", 1, [12.5] * 28, 0),
        ("a", "xgb", 2, [900.0] * 28, 0),
        ("a", "naive", 2, [10.0] * 27, 0),
        ("b", "xgb", 1, [10.0] * 28, 0),
    )
    assert run(
        serving.compare_issued_models,
        sales_row("a", [10] * 40),
        sales_row("b", [10] * 40),
        **log,
    ) == [
        ("a", "xgb", 0.5, 0.25, 5, 2.5, 1, 1),
        ("b", None, *[math.inf] * 4, 0, 0),
    ]


def test_planned_fold_is_scored_on_last_days_of_test_window(run):
    plans = [("a", 10, 11, 50), ("a", 10, 30, 99), ("a", 10, 10, 50), ("b", 10, 11, 50)]
    table = data.table(
        FOLD_PLAN_TYPES,
        [
            (n, series_id, *map(date_for_day, days))
            for n, (series_id, *days) in enumerate(plans)
        ],
    )
    rows = run(
        baselines.backtest_planned_folds,
        sales_row("a", [6] * 10 + [99] * 12 + [8] * 28),
        fold_plans=table,
    )
    assert rows[0] == (0, "a", "ok", date_for_day(23), date_for_day(50), 0.25, 2)
    assert [row[2] for row in rows[1:]] == ["short_window", "overlap", "unknown_series"]


def test_scaled_errors_use_differences_from_first_sale_onward(run):
    sales = [0] * (TRAIN_END - 3) + [2, 3, 10] + [2, 10] * 14
    assert run(baselines.backtest_scaled_errors, sales_row("a", sales)) == [
        ("a", 1, 2, 4, 1, approx(32**0.5 / 5))
    ]


def test_postings_shift_merged_backtest_window(run):
    feed = data.feed_table(posting(1, "a", 260, 32), posting(2, "new", 5, 1))
    assert run(
        baselines.backtest_merged_history,
        sales_row("a", [4] * (TRAIN_END + 27)),
        sales_feed=feed,
    ) == [
        (
            "a",
            237,
            1,
            date_for_day(210),
            date_for_day(260),
            approx(1 / 32),
            approx(28**0.5),
        ),
        ("new", 1, 0, None, None, math.inf, math.inf),
    ]


def test_opposite_errors_cancel_at_aggregate_levels(run):
    rising = sales_row("a", [10] * TRAIN_END + [16] * 28)
    falling = sales_row("b", [10] * TRAIN_END + [4] * 28)
    scores = {
        row[:2]: row[2:]
        for row in run(baselines.backtest_by_hierarchy_level, rising, falling)
    }
    assert (scores["item_id", "a"], scores["item_id", "b"]) == (
        (1, 0.375, 6),
        (1, 1.5, 6),
    )
    assert scores["store_id", "S"] == scores["total", "all"] == (2, 0, 0)


def test_elasticity_is_minus_one_when_doubling_price_halves_demand(run):
    prices = data.price_table(*[("a", week, 1.0 + week % 2) for week in range(1, 10)])
    sales = sales_row("a", ([3] * 7 + [6] * 7) * 4 + [0] * 7)
    assert run(demand.price_elasticity, sales, weekly_prices=prices) == [
        ("a", 8, approx(-1), approx(math.log(6)))
    ]


def test_counts_leading_interior_and_trailing_price_gaps(run):
    prices = data.price_table(("a", 2, 0.0), ("a", 3, math.nan), ("a", 5, 2.0))
    rows = run(
        demand.price_gap_audit,
        sales_row("a", [2] * 38),
        sales_row("b", [1] * 38),
        weekly_prices=prices,
    )
    assert rows == [("a", 14, 17, 7, 0, 14, 48), ("b", 0, 0, 0, 38, 38, 38)]


def test_zero_sales_runs_start_after_launch_and_end_on_negative_sales(run):
    sales = [0] * 8 + [10, 10] + [0] * 7 + [-2] + [0] * 6 + [7] + [0] * 9
    assert run(demand.zero_sales_runs, sales_row("a", sales))[::-1] == [
        ("a", date_for_day(11), date_for_day(17), 7, False, 2),
        ("a", date_for_day(26), date_for_day(34), 9, True, 1),
    ]


def test_event_and_snap_lift_is_relative_to_baseline_days(run):
    overrides = {
        1: {"event_name_1": "Fair", "event_name_2": "Fair", "snap_CA": 1},
        2: {"snap_CA": 1},
        3: {"snap_TX": 1},
    }
    calendar = data.table(
        CALENDAR_TYPES,
        [data.calendar_row(day, **overrides.get(day, {})) for day in range(1, 5)],
    )
    assert run(
        demand.event_and_snap_lift, sales_row("a", [12, 4, 1, 3]), day_calendar=calendar
    ) == [
        ("cat", "event", "Fair", 1, 12, 2, 6),
        ("cat", "snap", "snap", 2, 8, 2, 4),
    ]


def test_resolves_latest_model_as_of_request_time(run):
    files = data.registry_table(
        metadata_file("a", "9", 0),
        metadata_file("a", "2", 1),
        metadata_file("a", "3", 5),
    )
    seconds = [-1, 60, 90.9]
    requests = data.table(
        REQUEST_TYPES,
        [(n, "a", NOON + dt.timedelta(seconds=s)) for n, s in enumerate(seconds)],
    )
    rows = run(
        registry.model_as_of_request, registry_files=files, series_requests=requests
    )
    assert [row[2:] for row in rows] == [(None, None, 0), ("2", 0, 2), ("2", 30, 2)]


def test_score_drift_between_versions(run):
    files = data.registry_table(
        metadata_file("a", "1"),
        metadata_file(
            "a", "2", cv_mape={"naive": 1, "xgb": 0.75}, features=["lag_1", "wday"]
        ),
        metadata_file(
            "a",
            "3",
            cv_mape={"naive": 1, "xgb": math.inf},
            features=["lag_1", "wday"],
            best_model="other",
        ),
    )
    assert [
        row[2:] for row in run(registry.model_score_drift, registry_files=files)
    ] == [
        (None, 0.25, None, 0.25, None, None),
        ("1", 0.75, 0.5, 0.25, False, True),
        ("2", math.inf, None, 0.25, True, False),
    ]


def test_postings_trigger_retraining_only_for_training_days_restated_after_save(run):
    later = NOON + dt.timedelta(seconds=1)
    postings = [
        ("fresh", 1, NOON),
        ("fresh", 3, later),
        ("stale", 1, later),
        ("stale", 1, later),
        ("stale", 2, later),
    ]
    rows = run(
        registry.retrain_candidates,
        *[
            sales_row(series_id, [250, 250])
            for series_id in ("fresh", "stale", "unsaved")
        ],
        sales_row("slow", [250, 249]),
        sales_feed=data.feed_table(
            *[
                posting(n, *key, 1, posted_at=ts)
                for n, (*key, ts) in enumerate(postings)
            ]
        ),
        registry_files=data.registry_table(
            metadata_file("fresh", "1"), metadata_file("stale", "1")
        ),
    )
    assert rows == [
        ("stale", "restated", 500, NOON, 2),
        ("unsaved", "no_model", 500, None, 0),
    ]


def test_run_summary_aggregates_scored_rows(run):
    rows = [
        report_line(1, "a", 1.0, 0.5),
        report_line(1, "b", 2.0, 2.5, best_model="naive"),
    ]
    table = data.report_table(
        *rows,
        rows[0],
        report_line(1, "c", math.inf, 0.1),
        report_line(1, "d", 0.0, 0.0),
    )
    assert run(reports.report_run_summary, past_reports=table) == [
        (1, 4, 3, 2, 1.5, 1.5, -25, 12.5, 50, "a", "b")
    ]


def test_pruning_preserves_active_models_and_is_idempotent(spark, tmp_path):
    extra_file = f"{data.series_folder('a')}/v2/notes.txt", "", NOON
    files = data.registry_table(
        *[metadata_file("a", version) for version in "124567"],
        pointer_file("a", "1"),
        extra_file,
    )
    models = data.model_table(*[("a", version, 1.0, []) for version in "123456"])
    requests = data.table(REQUEST_TYPES, [(1, "a", NOON)])
    input_dir = data.write_tables(
        tmp_path, registry_files=files, saved_models=models, series_requests=requests
    )
    decisions = values(
        registry.prune_model_registry(spark, input_dir, str(tmp_path)),
        "reason",
        "n_files",
        by="version",
    )
    assert decisions == [
        ("pointed", 1),
        ("superseded", 2),
        ("broken", 0),
        *[("recent", 1)] * 3,
        ("pending", 1),
    ]
    pruned_dir = data.write_tables(
        *(tmp_path / "pruned_registry").iterdir(), series_requests=requests
    )
    assert values(
        registry.prune_model_registry(spark, pruned_dir).filter("kept"),
        "version",
        by="version",
    ) == list("14567")
    assert spark.read.parquet(f"{pruned_dir}/registry_files.parquet").count() == 6
    assert_same_rows(
        registry.load_latest_models(spark, pruned_dir),
        registry.load_latest_models(spark, input_dir),
    )


def test_nightly_run_uses_new_sales_and_prices_and_covers_every_series(spark, tmp_path):
    trees = [
        data.stump("lag_1", 50, 0.0, 10.0),
        data.stump("sell_price", 5, 0.0, 100.0),
    ]
    input_dir = data.write_tables(
        tmp_path / "tables",
        sales_wide=data.sales_table(
            sales_row("a", [3] * 32), sales_row("bare", [4] * 32)
        ),
        day_calendar=data.calendar_table(37),
        weekly_prices=data.price_table(("a", 1, 2.0), ("new", 6, 7.0)),
        sales_feed=data.feed_table(
            posting(1, "a", 33, 60), posting(1, "a", 33, 60), posting(2, "new", 34, 8)
        ),
        csv_uploads=data.upload_table(
            "prices", "store_id,item_id,wm_yr_wk,sell_price\nS,a,6,9.0\n"
        ),
        registry_files=data.registry_table(
            pointer_file("a", "1"), pointer_file("new", "1")
        ),
        saved_models=data.model_table(("a", "1", 1.0, trees), ("new", "1", 1.0, [])),
    )
    for _ in range(2):
        predictions_df = serving.publish_nightly_predictions(
            spark, input_dir, str(tmp_path)
        )
        assert values(
            predictions_df,
            "id",
            "horizon",
            "sell_price",
            "version",
            "y_pred",
            by=["id", "date"],
        ) == [
            *[
                ("a", n, price, "1", y)
                for n, price, y in [(1, 2, 11), (2, 2, 1), (3, 9, 101), (4, 9, 111)]
            ],
            *[("bare", n, 0, None, 4) for n in range(1, 6)],
            *[("new", n, 7, None, 8) for n in range(1, 4)],
        ]
    fallback_df = Outputs(spark, str(tmp_path)).table("baseline_series").read()
    assert sorted(fallback_df.collect()) == [
        ("bare", "no_pointer"),
        ("new", "short_history"),
    ]

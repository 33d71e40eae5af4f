"""Streaming jobs match a single batch run over all rows, regardless of arrival order or restarts."""

import datetime as dt
import statistics
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.schemas import PRICE_TYPES
from shelfcast.storage.table import Outputs, Table
from shelfcast.streaming import postings, runner
from shelfcast.streaming.registry import maintain_latest_models
from tests import small_data as data
from tests.comparison import values
from tests.small_data import date_for_day, posting

LATE_POSTED_AT = dt.datetime(2011, 6, 1)

FIRST_BATCH = [
    *[posting(day, "a", day, day) for day in range(2, 31)],
    posting(100, "b", 8, 600),
    posting(101, None, 8, 1),
]
SECOND_BATCH = [
    posting(30, "a", 30, 30),
    posting(101, None, 8, 1),
    posting(102, "a", 1, 50, posted_at=LATE_POSTED_AT),
    posting(103, "a", 24, 6, posted_at=LATE_POSTED_AT),
    *[posting(104, "b", 8, -590)] * 25_000,
    posting(105, "b", 9, None),
    posting(106, "b", 99, 7, posted_at=LATE_POSTED_AT),
]


@pytest.fixture(scope="module")
def calendar(spark):
    return data.make_calendar(spark, 35)


@pytest.fixture
def through_a_crash(spark, tmp_path, monkeypatch):
    """Run a job on one batch, inject a failure right after the second batch is written, then restart the job."""

    def run(start_job, read_stream=runner.read_postings, batches=None):
        first_batch, second_batch = batches or (
            data.feed_table(*FIRST_BATCH),
            data.feed_table(*SECOND_BATCH),
        )
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()

        def process_available():
            return start_job(
                read_stream(spark, str(landing_dir)), Outputs(spark, str(tmp_path))
            ).wait()

        def write_then_fail(table, *args):
            original_write(table, *args)
            if not table.path.endswith("shelf_prices"):
                raise OSError("the machine is gone")
            return table

        pq.write_table(first_batch, landing_dir / "1.parquet")
        process_available()
        pq.write_table(second_batch, landing_dir / "2.parquet")
        original_write = Table._write
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Table, "_write", write_then_fail)
            process_available()
        assert not spark.streams.active
        return process_available()

    return run


def test_daily_sales(spark, calendar, through_a_crash, tmp_path):
    daily_df = through_a_crash(
        lambda feed, outputs: postings.maintain_daily_sales(feed, calendar, outputs)
    )
    expected = [
        (50, 1),
        *[(30, 2) if day == 24 else (day, 1) for day in range(2, 31)],
        (10, 2),
        (0, 1),
    ]
    assert values(daily_df, "sales", "n_postings", by=["id", "date"]) == expected
    assert values(daily_df.filter("id = 'a' AND n_postings = 2"), "last_posted_at") == [
        LATE_POSTED_AT
    ]
    invalid_df = (
        Outputs(spark, str(tmp_path)).table("unusable_postings", ["posting_id"]).read()
    )
    assert values(invalid_df, "posting_id", "fault", by="posting_id") == [
        (101, "no_id"),
        (106, "unknown_day"),
    ]


def test_next_day_features(calendar, through_a_crash):
    features_df = through_a_crash(
        lambda feed, outputs: postings.maintain_next_day_features(
            feed, calendar, outputs
        )
    )
    row_a, row_b = features_df.orderBy("id").collect()
    sales = [30 if day == 24 else day for day in range(3, 31)]
    windows = sales[-7:], sales
    assert row_a[:2] == ("a", date_for_day(30))
    assert row_a[2:] == pytest.approx(
        (30, 30, 17, 3, *map(statistics.mean, windows), *map(statistics.stdev, windows))
    )
    assert row_b == ("b", date_for_day(9), 0, *[None] * 7)


def test_store_revenue(spark, calendar, through_a_crash):
    prices = spark.createDataFrame(
        data.price_table(("a", 2, 2.0), ("a", 4, 3.0), ("b", 77, 9.0))
    )
    revenue_df = through_a_crash(
        lambda feed, outputs: postings.maintain_store_revenue(
            feed, calendar, prices, outputs
        )
    )
    metrics_by_date = {row.date: row[2:] for row in revenue_df.collect()}
    assert len(metrics_by_date) == 30
    assert [metrics_by_date[date_for_day(day)] for day in (1, 8, 15, 24, 30)] == [
        (50, 100.0, 1, 1),
        (19, 16.0, 4, 3),
        (15, 30.0, 1, 1),
        (30, 90.0, 2, 0),
        (30, 90.0, 1, 1),
    ]


def test_store_lateness(calendar, through_a_crash):
    lateness_df = through_a_crash(
        lambda feed, outputs: postings.maintain_store_lateness(feed, calendar, outputs)
    )
    metrics_by_date = {row.posted_date: row[2:] for row in lateness_df.collect()}
    assert metrics_by_date[date_for_day(8)] == (4, 1, 0, 0, 0)
    assert metrics_by_date[LATE_POSTED_AT.date()] == (3, 1, 2, 56, 123)


def test_returns_drop_series_from_top_n(calendar, through_a_crash):
    top_series_df = through_a_crash(
        lambda feed, outputs: postings.maintain_top_series(feed, calendar, outputs, n=1)
    )
    assert top_series_df.collect() == [(1, "a", 520, True)]


def test_late_arriving_older_model_is_counted_without_replacing_latest(through_a_crash):
    first = data.registry_table(
        data.metadata_file("a/b", "2", best_model="newer"),
        data.pointer_file("a/b", "1"),
    )
    second = data.registry_table(
        data.metadata_file("a/b", "1"), data.metadata_file("a_b", "3")
    )
    latest_df = through_a_crash(
        maintain_latest_models, runner.read_registry_files, (first, second)
    )
    assert latest_df.orderBy("series_id").collect() == [
        ("a/b", "2", "newer", 0.25, 2),
        ("a_b", "3", "xgb", 0.25, 1),
    ]


def test_interval_triggered_job_starts_empty_and_processes_new_files(
    spark, calendar, tmp_path
):
    feed = runner.read_postings(spark, data.write_tables(tmp_path / "landing"))
    job = postings.maintain_top_series(
        feed, calendar, Outputs(spark, str(tmp_path)), interval="1 second"
    )
    try:
        assert job.current().isEmpty()
        data.write_tables(tmp_path, delivery=data.feed_table(*FIRST_BATCH))
        (tmp_path / "delivery.parquet").rename(tmp_path / "landing" / "1.parquet")
        while job.current().isEmpty():
            job.queries[0].processAllAvailable()
        assert values(job.current(), "id", by="sales_rank") == ["b", "a"]
    finally:
        job.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_top_n_stays_exact_when_returns_exhaust_shortlist(
    spark, calendar, tmp_path, monkeypatch
):
    monkeypatch.setattr(postings, "_SHORTLIST_FACTOR", 2)
    batches = [{"a": 9, "b": 8, "c": 7, "d": 6}, {"a": -9, "d": 2}, {"b": -8}, {"c": 1}]
    top_per_batch = []
    for batch_id, units in enumerate(batches):
        rows = [
            posting(10 * batch_id + i, series_id, 1, units[series_id])
            for i, series_id in enumerate(units)
        ]
        landing_dir = data.write_tables(
            tmp_path / "landing", **{str(batch_id): data.feed_table(*rows)}
        )
        feed = runner.read_postings(spark, landing_dir)
        outputs = Outputs(spark, str(tmp_path))
        top_per_batch.append(
            postings.maintain_top_series(feed, calendar, outputs, n=1)
            .wait()
            .first()[1:3]
        )
    assert top_per_batch == [("a", 9), ("b", 8), ("d", 8), ("c", 8)]


@pytest.mark.parametrize(
    "job",
    [
        postings.maintain_next_day_features,
        postings.maintain_store_revenue,
        postings.maintain_top_series,
    ],
)
def test_small_batch_does_not_shuffle_large_table(spark, calendar, tmp_path, job):
    keys = [str(i) for i in range(20_000)]
    prices = spark.createDataFrame(
        data.table(PRICE_TYPES, [(key, key, 1, 2.0) for key in keys])
    )
    inputs = (
        (calendar, prices) if job is postings.maintain_store_revenue else (calendar,)
    )
    jvm_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()

    feed = runner.read_postings(spark, data.write_tables(tmp_path / "landing"))
    running_job = job(feed, *inputs, Outputs(spark, str(tmp_path)), "200 milliseconds")
    shuffle_bytes = []
    try:
        for day, batch_keys in enumerate([keys, keys, keys[:1]], 1):
            rows = [
                posting(day * 10**6 + int(key), key, day, 1, store_id=key)
                for key in batch_keys
            ]
            data.write_tables(tmp_path, delivery=data.feed_table(*rows))
            bytes_before, n_writes = get_shuffle_write_bytes(), len(
                list(Path(running_job.table.path).glob("0*"))
            )
            (tmp_path / "delivery.parquet").rename(
                tmp_path / "landing" / f"{day}.parquet"
            )
            while (
                len(list(Path(running_job.table.path).glob("0*/_SUCCESS"))) == n_writes
            ):
                running_job.queries[0].processAllAvailable()
            shuffle_bytes.append(get_shuffle_write_bytes() - bytes_before)
    finally:
        running_job.stop()
    assert 0 < shuffle_bytes[2] < shuffle_bytes[1] / 50

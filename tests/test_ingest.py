"""Tests for ingest job outputs, quarantined records and idempotency."""

import pytest
from pyspark.sql.functions import col

from shelfcast.operators import price_updates
from shelfcast.operators.features import add_sales_features
from shelfcast.operators.feed import DAY_KEY
from shelfcast.operators.history import History
from shelfcast.plans import ingest, sql
from shelfcast.schemas import PRICE_KEY
from shelfcast.sources import uploads
from shelfcast.sources.csv_files import read_sales
from shelfcast.sources.tables import Tables
from shelfcast.storage.table import Outputs, Table
from tests import small_data as data
from tests.comparison import assert_same_rows, run_sql, values

PRICE_HEADER = "store_id,item_id,wm_yr_wk,sell_price"


@pytest.fixture(scope="module")
def merged(messy_dir):
    return run_sql(sql.load_statement("merge_feed_into_history"), messy_dir)


def test_sales_ingest_unquotes_fields_and_records_rejection_reasons(
    spark, messy_dir, tmp_path
):
    sales_df = ingest.ingest_sales_files(spark, messy_dir, str(tmp_path)).filter(
        "file_id = 1 AND line_no = 2"
    )
    assert values(sales_df, "store_id", "state_id", "cat_id", "d", "sales", by="d") == [
        ("s,1", ' "x" ', None, "d_1", -4),
        ("s,1", ' "x" ', None, "d_2", 3),
    ]
    rejected_df = Outputs(spark, str(tmp_path)).table("rejected_sales").read()
    assert values(
        rejected_df, "file_id", "line_no", "reason", by=["file_id", "line_no"]
    ) == [
        (1, 5, "no_key"),
        *[(2, line, "bad_number") for line in (3, 4, 5, 6)],
        (2, 7, "bad_shape"),
        (3, None, "missing_columns"),
        (5, None, "no_content"),
        (6, None, "no_content"),
    ]


def test_long_quoted_field_is_not_truncated(spark):
    files = data.upload_table(
        "prices", PRICE_HEADER + '\nS,"' + 'a,""' * 100_000 + '",1,2'
    )
    assert (
        uploads.read_price_lines(spark.createDataFrame(files)).first().item_id
        == 'a,"' * 100_000
    )


def test_price_upserts_are_order_independent_and_idempotent(spark, tmp_path):
    files = data.upload_table(
        "prices",
        f"{PRICE_HEADER}\nS,a,1,5\nS,a,2,6\nS,a,3,7",
        f"{PRICE_HEADER}\nS,a,1,8\nS,a,2,9\nS,a,3,",
    )
    lines = uploads.read_price_lines(spark.createDataFrame(files))
    for file_order in ([1, 2], [2, 1, 2]):
        table = Table(spark, str(tmp_path / str(len(file_order))), PRICE_KEY)
        price_updates.initialise_price_table(
            table, spark.createDataFrame(data.price_table(("a", 1, 1.0), ("a", 4, 4.0)))
        )
        for file_id in file_order:
            price_updates.upsert_price_lines(
                table, lines.filter(col("file_id") == file_id)
            )
        expected = [(8, "updated"), (9, "inserted"), (7, "inserted"), (4, "kept")]
        assert values(table.read(), "sell_price", "action", by="wm_yr_wk") == expected


def test_merge_recovers_from_interruption_and_is_idempotent(
    spark, messy_dir, merged, tmp_path
):
    ingest.merge_feed_into_history(spark, messy_dir, str(tmp_path))
    (success_marker,) = tmp_path.glob("history/*-upsert/_SUCCESS")
    success_marker.unlink()
    outputs = Outputs(spark, str(tmp_path))
    assert set(values(outputs.table("history", DAY_KEY).read(), "source")) == {"wide"}
    for _ in range(2):
        assert_same_rows(
            ingest.merge_feed_into_history(spark, messy_dir, str(tmp_path)), merged
        )
    quarantined_df = outputs.table("unusable_postings").read().filter("posting_id < 0")
    assert values(quarantined_df, "fault", by="posting_id") == [
        "unknown_day",
        "unknown_day",
        "no_id",
    ]


def test_wide_export_round_trips_merged_history(spark, messy_dir, merged, tmp_path):
    for _ in range(2):
        ingest.export_wide_sales(spark, messy_dir, str(tmp_path))
    _, latest_export = sorted((tmp_path / "wide_sales").iterdir())
    wide_df = read_sales(spark, str(latest_export), exact_text=True)
    daily_df = History.from_wide(wide_df, Tables(spark, messy_dir).calendar).daily(
        "cell"
    )
    assert_same_rows(
        daily_df.filter("cell IS NOT NULL").drop("cell"),
        merged.select([*DAY_KEY, "sales"]),
    )
    assert wide_df.filter("id = 'newcomer'").first()[:6] == (
        "newcomer",
        "newcomer",
        "dept",
        "cat",
        "S",
        "CA",
    )

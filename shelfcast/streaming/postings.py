"""Streaming jobs that maintain tables derived from store postings.

Postings can arrive days or months late and be redelivered, so these jobs use no watermark and count each
posting exactly once. Results do not depend on arrival order, batch boundaries or restarts. Deduplication is
keyed by posting ID and sums use map-side aggregation, so store or series skew does not overload any task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    expr,
    map_from_entries,
    struct,
    when,
)

from shelfcast.config import LAGS, MIN_TOTAL_SALES, TOP_N_SERIES, WARMUP_DAYS, WINDOWS
from shelfcast.functions.numbers import to_decimal_amount
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.feed import (
    DAY_KEY,
    validate_postings,
    sum_posted_sales,
    unusable_postings,
    get_valid_postings,
)
from shelfcast.operators.partitioning import (
    MAX_BROADCAST_KEYS,
    ROWS_PER_TASK,
    measure_key_skew,
    hint_merge_join,
    task_count,
)
from shelfcast.operators.prices import (
    filled_prices,
    observed_prices,
    price_spans,
    filter_prices_by_series,
)
from shelfcast.operators.selection import top_series
from shelfcast.schemas import SALES_FEATURES, STORE_ITEM_KEY, UNKNOWN, to_ddl
from shelfcast.storage.table import Outputs, Table
from shelfcast.storage.workspace import scratch_folder, stored
from shelfcast.streaming.runner import (
    BATCHES_PER_COMPACTION,
    StreamJob,
    start,
    start_upserts,
    join_stored_rows,
)

# Maximum number of days after the sales date for a posting to count as on time.
ON_TIME_DAYS = 1

# Size of the best-seller shortlist, as a multiple of the top-N size.
_SHORTLIST_FACTOR = 50


def maintain_daily_sales(
    postings: DataFrame,
    calendar: Calendar,
    outputs: Outputs,
    interval: str | None = None,
) -> StreamJob:
    """Maintain daily sales per series, and quarantine postings with a missing ID or an unknown day."""
    table = outputs.table(
        "daily_sales",
        DAY_KEY,
        "id string, date date, sales bigint, n_postings bigint, last_posted_at timestamp_ntz",
    )
    quarantine_table = outputs.table("unusable_postings", ["posting_id"])
    daily_sales_df = (
        _deduplicate_postings(
            get_valid_postings(postings, calendar), *DAY_KEY, "sales", "posted_at"
        )
        .groupBy(*DAY_KEY)
        .agg(
            sum_posted_sales().alias("sales"),
            count("*").alias("n_postings"),
            F.max("posted_at").alias("last_posted_at"),
        )
    )

    def quarantine_invalid(batch: DataFrame, _: int) -> None:
        quarantine_table.upsert(unusable_postings(batch, calendar))

    queries = start_upserts(daily_sales_df, table, interval), start(
        postings, quarantine_table, "append", quarantine_invalid, interval
    )
    return StreamJob(table, queries)


def maintain_store_lateness(
    postings: DataFrame,
    calendar: Calendar,
    outputs: Outputs,
    interval: str | None = None,
) -> StreamJob:
    """Maintain counts of late and invalid postings per store and posting date."""
    table = outputs.table(
        "store_lateness",
        ["store_id", "posted_date"],
        "store_id string, posted_date date, n_postings bigint, n_unusable bigint, n_late bigint,"
        " late_units bigint, max_delay_days int",
    )
    delays_df = validate_postings(postings, calendar).selectExpr(
        "posting_id",
        f"coalesce(store_id, '{UNKNOWN}') AS store_id",
        "date(posted_at) AS posted_date",
        "if(fault IS NULL, datediff(date(posted_at), date), NULL) AS delay",
        "sales",
    )
    counts_df = (
        _deduplicate_postings(delays_df, "store_id", "posted_date", "delay", "sales")
        .groupBy("store_id", "posted_date")
        .agg(
            expr("count(*) AS n_postings"),
            expr("count_if(delay IS NULL) AS n_unusable"),
            expr(f"count_if(delay > {ON_TIME_DAYS}) AS n_late"),
            expr(
                f"sum(if(delay > {ON_TIME_DAYS}, coalesce(sales, 0), 0)) AS late_units"
            ),
            expr("max(delay) AS max_delay_days"),
        )
    )
    return StreamJob(table, (start_upserts(counts_df, table, interval),))


def maintain_top_series(
    postings: DataFrame,
    calendar: Calendar,
    outputs: Outputs,
    interval: str | None = None,
    n: int = TOP_N_SERIES,
    min_total_sales: int = MIN_TOTAL_SALES,
) -> StreamJob:
    """Maintain the top ``n`` series by total sales.

    Product returns can push a series out of the top ``n``, so a longer ``shortlist`` is kept. Each batch merges
    in only its changed totals: a series at or above the previous cutoff outranks every series off the shortlist.
    The shortlist is rebuilt from all totals only when fewer than ``n`` candidates remain.
    """
    table = outputs.table(
        "top_series",
        schema="sales_rank int, id string, total_sales bigint, has_volume boolean",
    )
    totals_table = outputs.table(
        "series_totals", ["id"], "id string, total_sales bigint"
    )
    shortlist_table = outputs.table(
        "shortlist", schema="id string, total_sales bigint, sales_rank int"
    )
    deduplicated_df = _deduplicate_postings(
        get_valid_postings(postings, calendar), "id", "sales"
    )
    totals_df = deduplicated_df.groupBy("id").agg(
        sum_posted_sales().alias("total_sales")
    )

    def update_top_series(batch: DataFrame, _: int) -> None:
        changes_df = totals_table.upsert(batch, BATCHES_PER_COMPACTION).last_write()
        candidates_df = shortlist_table.read()
        if cutoff := candidates_df.orderBy(desc("sales_rank")).first():
            meets_cutoff = when(
                col("total_sales") == cutoff.total_sales, col("id") <= cutoff.id
            )
            meets_cutoff = meets_cutoff.otherwise(
                col("total_sales") > cutoff.total_sales
            )
            changed_candidates_df = changes_df.join(
                broadcast(candidates_df), "id", "left_semi"
            )
            unchanged_df = candidates_df.drop("sales_rank").join(
                broadcast(changed_candidates_df), "id", "left_anti"
            )
            candidates_df = unchanged_df.union(changes_df.filter(meets_cutoff))
        candidates_df = (
            candidates_df if candidates_df.count() >= n else totals_table.read()
        )
        ranked_df = shortlist_table.replace(
            top_series(candidates_df, _SHORTLIST_FACTOR * n)
        ).read()
        top_n_df = ranked_df.filter(col("sales_rank") <= n).select(
            "sales_rank", "id", "total_sales"
        )
        table.replace(
            top_n_df.withColumn("has_volume", col("total_sales") >= min_total_sales)
        )

    return StreamJob(
        table, (start(totals_df, table, "update", update_top_series, interval),)
    )


def maintain_store_revenue(
    postings: DataFrame,
    calendar: Calendar,
    prices: DataFrame,
    outputs: Outputs,
    interval: str | None = None,
) -> StreamJob:
    """Maintain daily units and revenue per store, using a snapshot of weekly prices taken at job start.

    Each batch is aggregated by item and day before the price join, so a best seller is looked up once per day.
    """
    table = outputs.table(
        "store_revenue",
        ["store_id", "date"],
        "store_id string, date date, units bigint, revenue double, n_postings bigint, n_filled bigint,"
        " exact_revenue decimal(38,15), batch_id bigint",
    )
    weeks = calendar.weeks()
    weekly_prices_df = price_spans(prices, weeks).withColumns(
        {"filled": filled_prices(len(weeks)), "own": observed_prices()}
    )
    shelf_prices_df = (
        outputs.table("shelf_prices")
        .replace(weekly_prices_df.drop("price_spans"))
        .read()
    )
    dated_df = postings.filter("store_id IS NOT NULL").join(
        calendar.table("date", "week_place"), "d"
    )
    measures = ("units", "n_postings", "n_filled", "exact_revenue")

    def compute_increments(batch: DataFrame, scratch_dir: str) -> DataFrame:
        return (
            _aggregate_daily_with_prices(
                stored(batch.drop("posting_id"), scratch_dir), shelf_prices_df
            )
            .withColumn(
                "n_filled", expr("if(get(own, week_place) IS NULL, n_postings, 0)")
            )
            .withColumn(
                "exact_revenue",
                to_decimal_amount(expr("units * coalesce(get(filled, week_place), 0)")),
            )
            .groupBy(*table.keys)
            .agg(*[F.sum(name).alias(name) for name in measures])
        )

    def merge_totals(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: expr(f"{name} + coalesce(stored.{name}, 0)") for name in measures}
        ).select(
            *table.keys,
            "units",
            expr("double(exact_revenue) AS revenue"),
            "n_postings",
            "n_filled",
            to_decimal_amount(col("exact_revenue")),
            "batch_id",
        )

    upsert_batch = partial(
        _upsert_batch_totals, table, compute_increments, merge_totals
    )
    query = start(
        _deduplicate_postings(dated_df, *STORE_ITEM_KEY, "date", "week_place", "sales"),
        table,
        "append",
        upsert_batch,
        interval,
    )
    return StreamJob(table, (query,), bookkeeping=("exact_revenue", "batch_id"))


def maintain_next_day_features(
    postings: DataFrame,
    calendar: Calendar,
    outputs: Outputs,
    interval: str | None = None,
) -> StreamJob:
    """Maintain each series' lag and rolling features for the day after its latest feed date.

    Each row retains only the most recent days that the features need. Dates never disappear from the feed,
    so a day that has left this window cannot affect the features again, even if more postings arrive for it.
    """
    features_ddl = to_ddl(dict.fromkeys(SALES_FEATURES, "double"))
    schema = f"id string, last_date date, {features_ddl}, days map<date,bigint>, batch_id bigint"
    table = outputs.table("next_day_features", ["id"], schema)

    def compute_increments(batch: DataFrame, _: str) -> DataFrame:
        daily_sales_df = batch.groupBy(*DAY_KEY).agg(sum_posted_sales().alias("sales"))
        return daily_sales_df.groupBy("id").agg(
            map_from_entries(collect_list(struct("date", "sales"))).alias("days")
        )

    def merge_totals(df: DataFrame) -> DataFrame:
        merged_days_sql = "map_zip_with(days, stored.days, (date, new, old) -> coalesce(new, 0) + coalesce(old, 0))"
        latest_days_sql = f"slice(sort_array(map_entries(coalesce({merged_days_sql}, days)), false), 1, {WARMUP_DAYS})"
        return (
            df.selectExpr("id", "batch_id", f"{latest_days_sql} AS latest")
            .withColumn("days", map_from_entries("latest"))
            .selectExpr(
                "id",
                "latest[0].key AS last_date",
                *_next_day_features_sql("latest.value"),
                "days",
                "batch_id",
            )
        )

    upsert_batch = partial(
        _upsert_batch_totals, table, compute_increments, merge_totals
    )
    query = start(
        _deduplicate_postings(
            get_valid_postings(postings, calendar), *DAY_KEY, "sales"
        ),
        table,
        "append",
        upsert_batch,
        interval,
    )
    return StreamJob(table, (query,), bookkeeping=("days", "batch_id"))


def _upsert_batch_totals(
    table: Table,
    increments: Callable[[DataFrame, str], DataFrame],
    totals: Callable[[DataFrame], DataFrame],
    batch: DataFrame,
    batch_id: int,
) -> None:
    """Aggregate a batch by key with ``increments``, merge in existing rows with ``totals``, and upsert the result."""
    with scratch_folder(batch.sparkSession, "batch") as scratch_dir:
        changes_df = join_stored_rows(
            stored(increments(batch, scratch_dir), scratch_dir), table, batch_id
        )
        table.upsert(totals(changes_df), BATCHES_PER_COMPACTION)


def _aggregate_daily_with_prices(
    postings: DataFrame, shelf_prices_df: DataFrame
) -> DataFrame:
    """Aggregate materialised postings by store, item and day, then left join ``shelf_prices_df``.

    The aggregation and join share one shuffle, whose partition count scales with the number of postings.
    The aggregation gets its own shuffle only if a skewed key has more than ``ROWS_PER_TASK`` postings.
    """
    n_postings, max_postings_per_key = measure_key_skew(postings, *STORE_ITEM_KEY)
    n_partitions = task_count(postings.sparkSession, n_postings)
    if n_postings <= MAX_BROADCAST_KEYS:
        shelf_prices_df = filter_prices_by_series(shelf_prices_df, broadcast(postings))
    if max_postings_per_key <= ROWS_PER_TASK:
        postings = postings.repartition(n_partitions, *STORE_ITEM_KEY)
    grouped_by_day = postings.groupBy(*STORE_ITEM_KEY, "date", "week_place")
    daily_sales_df = grouped_by_day.agg(
        sum_posted_sales().alias("units"), count("*").alias("n_postings")
    )
    return daily_sales_df.repartition(n_partitions, *STORE_ITEM_KEY).join(
        hint_merge_join(shelf_prices_df), list(STORE_ITEM_KEY), "left"
    )


def _deduplicate_postings(postings: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate postings by ``posting_id``, keeping the first delivery and only the required columns.

    Streaming ``dropDuplicates`` has no map-side step, so it would shuffle all copies of a posting to one
    task. Each Arrow batch is therefore deduplicated before the shuffle, which no built-in operator does statelessly.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(batch["posting_id"].unique(), batch["posting_id"])
            )

    projected_df = postings.select("posting_id", *columns)
    return projected_df.mapInArrow(
        deduplicate_batches, projected_df.schema
    ).dropDuplicates(["posting_id"])


def _next_day_features_sql(sales_array: str) -> list[str]:
    """Build SQL expressions for the next day's sales features from an array of sales ordered newest first."""

    def build_window_sum(n: int, term: str) -> str:
        window_sql = (
            f"if(size({sales_array}) >= {n}, slice({sales_array}, 1, {n}), NULL)"
        )
        return f"aggregate({window_sql}, 0D, (sum, sales) -> sum + {term})"

    return [
        *[f"double(get({sales_array}, {lag - 1})) AS lag_{lag}" for lag in LAGS],
        *[f"{build_window_sum(n, 'sales')} / {n} AS roll_mean_{n}" for n in WINDOWS],
        *[
            f"sqrt({build_window_sum(n, f'pow(sales - roll_mean_{n}, 2)')} / {n - 1}) AS roll_std_{n}"
            for n in WINDOWS
        ],
    ]

"""Upsert uploaded price files into a weekly price table with one row per store, item and week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfcast.operators.partitioning import hint_merge_join
from shelfcast.operators.prices import mean_weekly_prices
from shelfcast.schemas import PRICE_KEY
from shelfcast.sources.uploads import UPLOAD_ORDER, get_latest_per_key
from shelfcast.storage.table import Table
from shelfcast.storage.workspace import checkpoint


def initialise_price_table(table: Table, prices: DataFrame) -> None:
    """Create the price table from the weekly price file if it does not already exist."""
    if not table.exists():
        null_upload_columns = [
            "CAST(NULL AS timestamp_ntz) AS uploaded_at",
            "bigint(NULL) AS file_id",
            "int(NULL) AS line_no",
        ]
        table.replace(
            mean_weekly_prices(prices).selectExpr(
                "*", "'kept' AS action", *null_upload_columns
            )
        )


def upsert_price_lines(table: Table, lines: DataFrame) -> None:
    """Upsert the valid lines that have a non-null price.

    Each row records its source upload and is only overwritten by a newer one, so the upsert is idempotent
    and files may be applied in any order.
    """
    upload_order_expr = f"struct({', '.join(UPLOAD_ORDER)})"
    updates = checkpoint(
        get_latest_per_key(lines.filter("sell_price IS NOT NULL"), PRICE_KEY)
    )
    existing = table.matching(updates).selectExpr(
        *PRICE_KEY, "action AS last_action", f"{upload_order_expr} AS last_origin"
    )
    table.upsert(
        updates.join(hint_merge_join(existing), list(PRICE_KEY), "left")
        .filter(f"last_origin.file_id IS NULL OR {upload_order_expr} > last_origin")
        .withColumn(
            "action",
            expr("if(last_action IN ('kept', 'updated'), 'updated', 'inserted')"),
        )
        .select(*PRICE_KEY, "sell_price", "action", *UPLOAD_ORDER)
    )

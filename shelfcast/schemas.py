"""Column names and table schemas shared across the library."""

ID_COLUMNS = ("id", "item_id", "dept_id", "cat_id", "store_id", "state_id")
DAY_PREFIX = "d_"

STORE_ITEM_KEY = ("store_id", "item_id")
PRICE_KEY = (*STORE_ITEM_KEY, "wm_yr_wk")

# States with SNAP (food benefit) day flags in the calendar.
SNAP_STATES = ("CA", "TX", "WI")
SNAP_COLUMNS = tuple(f"snap_{state}" for state in SNAP_STATES)
DATE_PARTS = ("wday", "month", "year")
EVENT_COLUMNS = ("event_name_1", "event_type_1", "event_name_2", "event_type_2")
CALENDAR_COLUMNS = (*DATE_PARTS, *EVENT_COLUMNS, *SNAP_COLUMNS)

PANEL_COLUMNS = (*ID_COLUMNS, "date", "sales", "sell_price", *CALENDAR_COLUMNS)

# Model features, in the order used by saved models and exported matrices.
CALENDAR_FEATURES = ("wday", "month", "year", "dow", "weekofyear", "has_event", "snap")
PRICE_FEATURES = (
    "sell_price",
    "price_change_1",
    "price_rolling_mean_7",
    "price_rolling_mean_28",
)
SALES_FEATURES = (
    "lag_1",
    "lag_7",
    "lag_14",
    "lag_28",
    "roll_mean_7",
    "roll_mean_28",
    "roll_std_7",
    "roll_std_28",
)
MODEL_FEATURES = (*CALENDAR_FEATURES, *PRICE_FEATURES, *SALES_FEATURES)
FEATURE_GROUPS = {
    "calendar": CALENDAR_FEATURES,
    "price": PRICE_FEATURES,
    "sales": SALES_FEATURES,
}

# Model labels as they appear in reports and model metadata.
NAIVE = "naive"
TREES = "xgb"
TREES_AS_FALLBACK = "xgb_fallback_from_naive"
SCORE_COLUMNS = ("naive_cv_mape", "xgb_cv_mape", "naive_cv_rmse", "xgb_cv_rmse")

# Placeholder for a missing store, department, category or state in grouped results.
UNKNOWN = "unknown"

CALENDAR_TYPES = {
    "d": "string",
    "date": "string",
    "wm_yr_wk": "bigint",
    **dict.fromkeys(DATE_PARTS, "int"),
    **dict.fromkeys(EVENT_COLUMNS, "string"),
    **dict.fromkeys(SNAP_COLUMNS, "int"),
}
PRICE_TYPES = {
    "store_id": "string",
    "item_id": "string",
    "wm_yr_wk": "bigint",
    "sell_price": "double",
}
REPORT_TYPES = {
    "series_id": "string",
    "best_model": "string",
    **dict.fromkeys(SCORE_COLUMNS, "double"),
    "saved_version": "string",
    "saved_path": "string",
    "folds_used_naive": "bigint",
    "folds_used_xgb": "bigint",
}
POSTING_TYPES = {
    "posting_id": "bigint",
    **dict.fromkeys(ID_COLUMNS, "string"),
    "d": "string",
    "sales": "int",
    "posted_at": "timestamp_ntz",
}
REGISTRY_FILE_TYPES = {
    "path": "string",
    "content": "string",
    "modified_at": "timestamp_ntz",
}

# A model is an array of trees and a tree is an array of nodes, root first. A split node routes a row to
# index `below` if its feature is less than `threshold`, else to `above`; a leaf node sets only `leaf`.
TREES_TYPE = "array<array<struct<feature:string,threshold:double,below:int,above:int,leaf:double>>>"


def to_ddl(column_types: dict[str, str]) -> str:
    """Build a Spark DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in column_types.items()
    )


def quote_identifier(name: str) -> str:
    """Quote a column name, which may come from a file header, for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def day_columns(columns: list[str]) -> list[str]:
    """Return the names of the day columns in a wide sales table."""
    return [name for name in columns if name.startswith(DAY_PREFIX)]

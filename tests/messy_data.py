"""A complete edge-case test dataset. All data, including the malformed files, is synthetic."""

from __future__ import annotations

import datetime as dt
import math
import random

import pyarrow as pa

from shelfcast.schemas import CALENDAR_TYPES, PRICE_TYPES
from shelfcast.sources.tables import (
    FOLD_PLAN_TYPES,
    PREDICTION_LOG_TABLE,
    PREDICTION_LOG_TYPES,
    REQUEST_TYPES,
)
from tests import small_data as data
from tests.small_data import (
    NOON,
    date_for_day,
    metadata_file,
    pointer_file,
    posting,
    report_line,
    sales_row,
    stump,
)

INT32_MAX = 2**31 - 1
SPECIAL_CHARS_ID = ' Crème "brûlée", 🍮\\_validation_validation'


def messy_tables(n_days: int = 320) -> dict[str, pa.Table]:
    """Build all input tables, with ``n_days`` day columns in the wide sales table."""
    rng = random.Random(7)
    sales = _sales(rng, n_days)
    return {
        "sales_wide": sales,
        "day_calendar": _calendar(n_days),
        "weekly_prices": _prices(rng, sales, n_days),
        "sales_feed": _feed(rng, n_days),
        "csv_uploads": _uploads(),
        PREDICTION_LOG_TABLE: _prediction_log(rng, n_days),
        "fold_plans": _fold_plans(n_days),
        "registry_files": _registry_files(),
        "saved_models": _saved_models(),
        "past_reports": _reports(),
        "series_requests": _requests(),
    }


def _calendar(n_days: int) -> pa.Table:
    """Build a calendar in which days 3 and 100 to 104 are missing, and days 9 and 10 share a date."""
    rows = [
        data.calendar_row(
            day,
            date=date_for_day(9 if day == 10 else day).isoformat(),
            event_name_1={0: "NA", 1: 'Fête, "big"\nday', 2: ""}.get(day % 23),
            event_type_1={0: "Local", 3: "Local"}.get(day % 23),
            event_name_2={0: "NA", 5: " Second "}.get(day % 46),
            event_type_2={0: "Local"}.get(day % 46),
            snap_CA=None if day % 17 == 0 else int(day % 30 < 10),
            snap_TX=day % 2,
        )
        for day in range(n_days + 40, 0, -1)
        if day != 3 and not 100 <= day <= 104
    ]
    return data.table(CALENDAR_TYPES, rows)


def _sales(rng: random.Random, n_days: int) -> pa.Table:
    days = range(1, n_days + 1)
    seasonal_sales = [20 + 5 * (day % 7) + rng.randrange(3) for day in days]
    tripled = sales_row(
        "tripled",
        [rng.choice([None, 0, 1, 2, -1]) for _ in days],
        state_id="TX",
        dept_id=None,
    )
    spiked = sales_row(
        "spiked", [INT32_MAX if day in (15, 16) else 4 for day in days], store_id="T"
    )
    rows = [
        sales_row("a/b", seasonal_sales),
        sales_row("a_b", seasonal_sales, item_id="a/b", state_id="ca"),
        *[tripled, spiked, tripled, spiked, tripled],
        sales_row(
            SPECIAL_CHARS_ID,
            [rng.randrange(40) for _ in days],
            state_id=None,
            cat_id=None,
        ),
        sales_row(
            "NA",
            [0 if day < 50 or day > n_days - 40 else rng.randrange(9) for day in days],
            cat_id="unknown",
        ),
        sales_row("blank", [None for _ in days], store_id="s", dept_id=""),
        sales_row("just 499", [499 * (day == 12) for day in days], store_id="U"),
        sales_row("just 500", [500 * (day == n_days) for day in days], store_id="U"),
        sales_row(
            "returns", [-999 * (day == 5) for day in days], store_id="U", state_id="NV"
        ),
    ]
    wide = data.sales_table(*rows)
    return wide.select(rng.sample(wide.column_names, wide.num_columns))


def _prices(rng: random.Random, sales: pa.Table, n_days: int) -> pa.Table:
    store_item_keys = dict.fromkeys(
        zip(sales["store_id"].to_pylist(), sales["item_id"].to_pylist())
    )
    rows = [
        (store, item, week, rng.choice([None, math.nan, 0.0, 1.99, 2.49, 2.49, 3.1]))
        for store, item in store_item_keys
        if store != "U"
        for week in range(rng.randrange(1, 5), n_days // 7 + 4)
        for _ in range(rng.choice([0, 1, 1, 1, 3]))
    ]
    out_of_range_rows = [
        ("U", "just 500", n_days // 7 + 3, 7.0),
        ("U", "just 499", 999_999_999_999, 123456.789),
    ]
    return data.table(
        PRICE_TYPES, [*rows, *out_of_range_rows, ("S", "never sold", 1, -1.0)]
    )


def _feed(rng: random.Random, n_days: int) -> pa.Table:
    day_ranges = {
        "a/b": (n_days - 4, n_days + 36),
        "tripled": (2, 14),
        "newcomer": (1, n_days + 45),
        SPECIAL_CHARS_ID: (9, 11),
    }
    series_days = [
        (series_id, day)
        for series_id, day_range in day_ranges.items()
        for day in range(*day_range)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
    ]
    rows = [
        posting(
            posting_id,
            series_id,
            day,
            rng.choice([None, -2, 0, 3, 9]),
            posted_at=NOON + dt.timedelta(hours=posting_id % 50),
        )
        for posting_id, (series_id, day) in enumerate(series_days)
    ]
    rows += [
        posting(-1, None, 5, 4, item_id="a/b"),
        posting(-2, "a/b", 5, 4, d=None),
        posting(-3, "a/b", 5, 4, d="D_5"),
        posting(-4, "spiked", 20, INT32_MAX, store_id=None),
        posting(-5, "spiked", 20, INT32_MAX, item_id=None),
        posting(-6, "", 6, 1),
    ]
    rows += rng.sample(rows, 30)
    return data.feed_table(*rng.sample(rows, len(rows)))


def _uploads() -> pa.Table:
    id_header = "id,item_id,dept_id,cat_id,store_id,state_id"
    calendar_header = ",".join(CALENDAR_TYPES)
    sales_uploads = data.upload_table(
        "sales",
        f'\ufeff{id_header},d_2,note,"d_1"\r\na,i,,NA,"s,1"," ""x"" ",3.0,?,-4\r\n\r\n'
        'b,i,d,c,s,t,"NULL",,0\r\n,,,,,,7,,7\r\n',
        f"d_,{id_header}\n1,a,i,d,c,s,t\n1.5,a,i,d,c,s,t\n 1,a,i,d,c,s,t\n1234567890,a,i,d,c,s,t"
        "\n\u0661,a,i,d,c,s,t\n1,a,i\n1,a,i,d,c,s,t",
        "id,d_1\na,1",
        id_header,
        "",
        None,
    )
    price_uploads = data.upload_table(
        "prices",
        "sell_price,wm_yr_wk,item_id,store_id\n1.5,2,a/b,S\n2.5,002,a/b,S\nNA,3,a/b,S"
        '\n"1,5",4,a/b,S\n-3,7,new,S\n \n1,,a,S',
        "store_id,item_id,wm_yr_wk,sell_price\nS,new,7,4.\nS,new,7,1e3"
        "\nS,new,-7,1\nS,new,7,0,\nS,new,7,5\u2028\nS,new,7,6\n",
        "Store_id,item_id,wm_yr_wk,sell_price\nS,new,8,1",
        first_id=10,
    )
    calendar_uploads = data.upload_table(
        "calendar",
        f'{calendar_header}\nd_1,2020-02-29,1,1,2,2020,"a,b",,,,0,1,\nd_2,2020-03-01,1,2,3,2020,,,,,0,0,0',
        f"{calendar_header}\nd_1,2021-02-29,1,1,2,2021,,,,,0,0,0\nd_1,2021-2-3,1,1,2,2021,,,,,0,0,0"
        "\nd_1,2021-02-03,1,1,2,,,,,,0,0,0\nd_1,2021-02-03,1,1,2,2021,,,,,2,0,0"
        "\nD_1,2021-02-03,1,1,2,2021,,,,,0,0,0\nd_2,2020-03-02,1,2,3,2020,,,,,0,0,0"
        "\nd_2,2020-03-03,1,2,3,2020,,,,,0,0,0\nNA,2020-03-03,1,2,3,2020,,,,,0,0,0",
        first_id=20,
    )
    return pa.concat_tables([sales_uploads, price_uploads, calendar_uploads])


def _prediction_log(rng: random.Random, n_days: int) -> pa.Table:
    windows = [
        ("a/b", "naive", n_days - 40, 28),
        ("a/b", "xgb", n_days - 40, 30),
        ("a/b", "xgb", n_days + 30, 28),
        ("blank", "xgb", n_days - 30, 28),
        ("tripled", "planner", 1, 9),
        ("nobody", "xgb", 5, 3),
    ]
    rows = [
        (
            series_id,
            model,
            date_for_day(cutoff_day),
            date_for_day(cutoff_day + step),
            rng.uniform(-1, 50),
            NOON,
        )
        for series_id, model, cutoff_day, horizon in windows
        for step in range(1, horizon + 1)
    ]
    rows += [(*row[:4], value, NOON) for row, value in zip(rows, [None, math.nan, 3.0])]
    rows += [
        (*row[:4], 7.0, NOON + dt.timedelta(hours=1))
        for row in rows
        if row[1] == "planner"
    ][:4]
    rows += [
        (row[0], "naive", *row[2:4], 9.0, NOON) for row in rows if row[0] == "blank"
    ]
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    return data.table(PREDICTION_LOG_TYPES, rows_with_ids + rows_with_ids[::9])


def _fold_plans(n_days: int) -> pa.Table:
    bounds = [
        (40, 41, 68),
        (40, 41, 67),
        (102, 105, 190),
        (80, 90, 120),
        (50, 50, 90),
        (40, 70, 41),
        (-5, 1, 60),
    ]
    plans = [
        (series_id, *map(date_for_day, days))
        for series_id in ("tripled", "blank", "nobody", None)
        for days in bounds
    ]
    plans += [
        ("a/b", date_for_day(9), None, date_for_day(50)),
        ("a/b", date_for_day(9), date_for_day(11), date_for_day(n_days + 99)),
    ]
    return data.table(
        FOLD_PLAN_TYPES, [(plan_id, *plan) for plan_id, plan in enumerate(plans)]
    )


def _registry_files() -> pa.Table:
    fallback_metadata = {
        "cv_mape": {"naive": math.inf, "xgb": "Infinity"},
        "best_model": "xgb_fallback_from_naive",
    }
    path, content, timestamp = metadata_file("spiked", "2", 5)
    return data.registry_table(
        metadata_file(
            "a/b", "1", -10, xgb_params={"n_estimators": 800, "learning_rate": 0.03}
        ),
        metadata_file("a_b", "2", 0, note='é\n"quoted"'),
        metadata_file("a/b", "3", 0, features=["lag_1", "wday"], **fallback_metadata),
        metadata_file("a/b", "10", 9, cv_mape={"naive": 1, "xgb": 0.125}),
        pointer_file("a/b", "3"),
        metadata_file(SPECIAL_CHARS_ID, "1"),
        pointer_file(SPECIAL_CHARS_ID, "1"),
        (path, content[: content.index('"lag_1"') + 7], timestamp),
        (path + ".bak", content, timestamp),
        (path.replace("/v2/", "/v3/"), content + " and more", timestamp),
        (path.replace("/v2/", "/v4/"), f"[{content}]", timestamp),
        (path.replace("/v2/", "/v5/"), None, timestamp),
        pointer_file("spiked", "2"),
        metadata_file("NA", "1"),
        pointer_file("NA", 1),
        pointer_file("blank", "gone"),
        (f"{data.series_folder('returns')}/latest.json", "{'version': '1'}", NOON),
        (f"{data.series_folder('stray')}/notes.txt", "", NOON),
        ("backup/" + path, content, NOON),
    )


def _saved_models() -> pa.Table:
    trees = [
        stump("lag_1", 30, -1.5, 2.0),
        [{"leaf": 0.25}],
        stump("snap", 1, 0.0, 0.5),
        stump("roll_std_7", 10.9, 1, 0),
    ]
    return data.model_table(
        ("a/b", "1", 0.0, trees[:1]),
        ("a/b", "3", 33.0, trees),
        (SPECIAL_CHARS_ID, "1", 2.5, []),
        ("spiked", "2", 1.0, [stump("price_change_1", 0.01, 1, 2)]),
        ("NA", "1", 1.0, trees[1:2]),
        ("lonely", "1", 1.0, trees * 2),
    )


def _reports() -> pa.Table:
    rows = [
        report_line(1, "a/b", 0.5, 0.3, saved_version="1"),
        report_line(2, "a/b", 0.5 + 1e-12, 0.25, saved_version="1"),
        report_line(
            3, "a/b", math.inf, math.inf, saved_version="3", best_model="naive"
        ),
        report_line(2, "a_b", math.nan, 0.25, saved_version="2", best_model=None),
        report_line(2, SPECIAL_CHARS_ID, 0.5, None, saved_version="1"),
        report_line(2, "NA", 0.0, 0.0, saved_version="7"),
        report_line(2, "nobody", 0.4, math.nan),
        *[
            report_line(1, f"tied {n}", 1.0, [0.9996, 0.9875, 2.0][n % 3])
            for n in range(13)
        ],
    ]
    return data.report_table(*rows, *rows[:4])


def _requests() -> pa.Table:
    series_ids = [
        "a/b",
        "a_b",
        "A/B",
        "a/b ",
        SPECIAL_CHARS_ID,
        "tripled",
        "spiked",
        "NA",
        "blank",
        "returns",
        None,
    ]
    offsets = [
        dt.timedelta(minutes=-11),
        dt.timedelta(0),
        dt.timedelta(minutes=6, microseconds=999_999),
    ]
    rows = [
        (request_id, series_id, NOON + offsets[request_id % 3])
        for request_id, series_id in enumerate(series_ids * 3)
    ]
    return data.table(REQUEST_TYPES, rows + rows[:5])

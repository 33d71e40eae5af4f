"""Date parsing and calendar features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, weekday, weekofyear, when

from shelfcast.schemas import SNAP_COLUMNS, SNAP_STATES


def try_parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, returning null for any other text."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def snap_flag() -> Column:
    """Return the SNAP (food benefit) flag for the row's state, or 0 if the state is unknown or the flag is null."""
    cases = " ".join(
        f"WHEN '{state}' THEN {flag}" for state, flag in zip(SNAP_STATES, SNAP_COLUMNS)
    )
    return expr(f"coalesce(CASE state_id {cases} END, 0)")


def date_features() -> dict[str, Column]:
    """Derive the weekday (Monday is 0), ISO week and event flags from the date and event name columns."""
    return {
        "dow": weekday("date"),
        "weekofyear": weekofyear("date"),
        "has_event_1": expr("int(event_name_1 IS NOT NULL)"),
        "has_event_2": expr("int(event_name_2 IS NOT NULL)"),
        "has_event": expr("int(event_name_1 IS NOT NULL OR event_name_2 IS NOT NULL)"),
    }

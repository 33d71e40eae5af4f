"""The calendar dimension, which maps each day label to its date, week, events and SNAP (food benefit) flags."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from shelfcast.functions.calendar import try_parse_date
from shelfcast.schemas import CALENDAR_TYPES, DATE_PARTS, EVENT_COLUMNS, SNAP_COLUMNS

# About 160 years. This bounds the broadcast size and the length of a series.
MAX_CALENDAR_DAYS = 60_000


class Day(NamedTuple):
    """One position on a time axis. Labels that map to the same date share a position."""

    labels: tuple[str, ...]
    date: dt.date | None
    week: int | None

    @property
    def label(self) -> str:
        """The label used to look up this day's calendar row."""
        return self.labels[0]


class Calendar:
    """A validated calendar with a bounded size, unique labels and valid dates.

    It is the only input that does not grow with the number of series, so jobs use it to build
    their time axes before reading any sales. Event and SNAP columns are optional.
    """

    def __init__(self, days: DataFrame) -> None:
        optional_cols = [
            (
                name
                if name in days.columns
                else lit(None).cast(CALENDAR_TYPES[name]).alias(name)
            )
            for name in (*EVENT_COLUMNS, *SNAP_COLUMNS)
        ]
        raw_date = col("date").cast("string")
        parsed = days.withColumns({"date": try_parse_date(raw_date), "text": raw_date})
        typed = parsed.select(
            "d", "date", "wm_yr_wk", *DATE_PARTS, *optional_cols, "text"
        )
        rows = typed.limit(MAX_CALENDAR_DAYS + 1).toArrow()
        labels, dates, weeks, raw_dates = (
            rows.select(["d", "date", "wm_yr_wk", "text"]).to_pydict().values()
        )
        _validate_calendar(labels, dates, raw_dates)
        self.spark = days.sparkSession
        self._rows = rows.drop_columns("text")
        self._days = sorted(
            (
                Day((label,), date, week)
                for label, date, week in zip(labels, dates, weeks)
            ),
            key=lambda day: (day.date, len(day.label), day.label),
        )

    def table(self, *columns: str) -> DataFrame:
        """Return one row per label ``d`` with the given columns, marked for a broadcast join.

        In addition to the calendar columns, callers can select ``date_place`` and ``week_place``:
        the index of the day in ``dates()`` and of its week in ``weeks()``.
        """
        rows = self._rows
        for name, column, axis in (
            ("date_place", "date", [day.date for day in self.dates()]),
            ("week_place", "wm_yr_wk", self.weeks()),
        ):
            rows = rows.append_column(
                name, pc.index_in(rows[column], pa.array(axis, rows[column].type))
            )
        return broadcast(self.spark.createDataFrame(rows.select(["d", *columns])))

    def table_by_date(self, days: Sequence[Day] = ()) -> DataFrame:
        """Return one row per date. If several labels share a date, those in ``days`` take precedence."""
        label_by_date = {day.date: day.label for day in (*self.dates(), *days)}
        rows = self._rows.filter(
            pc.is_in(self._rows["d"], pa.array(label_by_date.values(), pa.string()))
        )
        return broadcast(
            self.spark.createDataFrame(rows.drop_columns(["d", "wm_yr_wk"]))
        )

    def describe(self, days: Sequence[Day]) -> list[dict]:
        """Return the calendar rows for ``days``, sorted by date."""
        labels = pa.array([day.label for day in days], pa.string())
        return (
            self._rows.filter(pc.is_in(self._rows["d"], labels))
            .sort_by("date")
            .to_pylist()
        )

    def dates(self, labels: Iterable[str] | None = None) -> list[Day]:
        """Return one ``Day`` per distinct date of ``labels``, or of the whole calendar, sorted by date."""
        known_days = self._days if labels is None else self._known(labels)
        date_groups = [
            list(group) for _, group in groupby(known_days, key=lambda day: day.date)
        ]
        return [
            group[0]._replace(labels=tuple(day.label for day in group))
            for group in date_groups
        ]

    def in_date_order(self, labels: Sequence[str]) -> list[Day]:
        """Return one ``Day`` per label, sorted by date, with labels missing from the calendar last."""
        return self._known(labels) + [
            Day((label,), None, None) for label in self.unknown(labels)
        ]

    def unknown(self, labels: Sequence[str]) -> list[str]:
        """Return the labels that are missing from the calendar."""
        known_labels = {day.label for day in self._days}
        return [label for label in labels if label not in known_labels]

    def weeks(self) -> list[int]:
        """Return the distinct week ids, ordered by their first date."""
        return list(dict.fromkeys(day.week for day in self._days))

    def _known(self, labels: Iterable[str]) -> list[Day]:
        requested_labels = set(labels)
        return [day for day in self._days if day.label in requested_labels]


def _validate_calendar(labels: list, dates: list, raw_dates: list) -> None:
    if len(labels) > MAX_CALENDAR_DAYS:
        raise ValueError(f"The calendar has more than {MAX_CALENDAR_DAYS} days.")
    for label, date, raw_date in zip(labels, dates, raw_dates):
        if label is None:
            raise ValueError(f"The calendar day {raw_date!r} has no label.")
        if date is None:
            raise ValueError(
                f"The calendar day {label} has the malformed date {raw_date!r}."
            )
    duplicates = [label for label, count in Counter(labels).items() if count > 1]
    if duplicates:
        raise ValueError(
            f"The calendar lists these day labels twice: {', '.join(duplicates)}"
        )

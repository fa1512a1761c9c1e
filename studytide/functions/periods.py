"""Calendar grains and the contiguous periods that overlap a date range."""

from collections.abc import Iterable
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from studytide.functions.literals import collection_literal

WHOLE_RANGE = "RANGE"
GRAINS = ("WEEK", "FORTNIGHT", "MONTH", "QUARTER", "SEMESTER", "YEAR", WHOLE_RANGE)

_MONTHS_PER_PERIOD = {"MONTH": 1, "QUARTER": 3, "SEMESTER": 6, "YEAR": 12}
_DAY = timedelta(days=1)


def period_start(date_col: Column | str, grain: str) -> Column:
    """Truncate ``date_col`` to the start of its period. Weeks start on Sunday, fortnights on the 1st and 16th."""
    if grain == "WEEK":
        return F.date_sub(F.next_day(date_col, "Sunday"), 7)
    if grain == "FORTNIGHT":
        return F.date_add(
            F.trunc(date_col, "month"),
            F.when(F.dayofmonth(date_col) > 15, 15).otherwise(0),
        )
    if grain == "SEMESTER":
        return F.add_months(
            F.trunc(date_col, "year"), F.when(F.month(date_col) > 6, 6).otherwise(0)
        )
    if grain in _MONTHS_PER_PERIOD:
        return F.trunc(date_col, grain)
    raise ValueError(f"{grain!r} is not a calendar grain")


def period_bounds(day: date, grain: str) -> tuple[date, date]:
    """Return the first and last day of the calendar period containing ``day``."""
    if grain == "WEEK":
        sunday = day - timedelta(days=day.isoweekday() % 7)
        return sunday, sunday + 6 * _DAY
    if grain == "FORTNIGHT":
        month_start, month_end = period_bounds(day, "MONTH")
        return (
            (month_start, day.replace(day=15))
            if day.day <= 15
            else (day.replace(day=16), month_end)
        )
    n_months = _MONTHS_PER_PERIOD[grain]
    month_offset = (day.month - 1) // n_months * n_months
    year_offset, next_month = divmod(month_offset + n_months, 12)
    return (
        date(day.year, month_offset + 1, 1),
        date(day.year + year_offset, next_month + 1, 1) - _DAY,
    )


class Period(NamedTuple):
    slot: int
    grain: str
    period_start_date: date
    period_end_date: date


class Calendar:
    """The periods of one or more grains over an inclusive date range, indexed by ``slot``.

    Period bounds are not clipped to the range. A fortnight is included only if it starts inside the
    range, and any non-calendar grain produces a single period covering the whole range.
    """

    def __init__(self, start: date, end: date, grains: Iterable[str | None]):
        self.start, self.end = start, end
        self.grains = tuple(dict.fromkeys(grain or WHOLE_RANGE for grain in grains))
        spans = [
            (grain, *bounds) for grain in self.grains for bounds in self._spans(grain)
        ]
        self.periods = [Period(slot, *span) for slot, span in enumerate(spans)]

    def periods_of(self, grain: str) -> list[Period]:
        """Return the periods of one grain. Their slots are consecutive."""
        return [period for period in self.periods if period.grain == grain]

    def has_day(self, date_col: str) -> Column:
        return F.col(date_col).between(self.start, self.end)

    def has_instant(self, timestamp_col: str) -> Column:
        start, end_exclusive = (
            F.lit(day).cast("timestamp_ntz") for day in (self.start, self.end + _DAY)
        )
        return (F.col(timestamp_col) >= start) & (F.col(timestamp_col) < end_exclusive)

    def slots(self, date_col: Column | str) -> Column:
        """Return the slots of the periods containing ``date_col`` (at most one per grain), or null if out of range."""
        slots_by_day = [[] for _ in range((self.end - self.start).days + 1)]
        for slot, _, first_day, last_day in self.periods:
            for slots in slots_by_day[
                max((first_day - self.start).days, 0) : (last_day - self.start).days + 1
            ]:
                slots.append(slot)
        return F.get(
            collection_literal(slots_by_day, "array<array<int>>"),
            F.datediff(date_col, F.lit(self.start)),
        )

    def by_slot(self) -> Column:
        """Return all periods as an array of structs with the fields of ``Period``, indexed by slot."""
        schema = "array<struct<slot:int,grain:string,period_start_date:date,period_end_date:date>>"
        return collection_literal([period._asdict() for period in self.periods], schema)

    def _spans(self, grain: str) -> list[tuple[date, date]]:
        spans, day = [], self.start
        while day <= self.end:
            is_whole_range = grain == WHOLE_RANGE or grain not in GRAINS
            first_day, last_day = (
                (self.start, self.end) if is_whole_range else period_bounds(day, grain)
            )
            if grain != "FORTNIGHT" or first_day >= self.start:
                spans.append((first_day, last_day))
            day = last_day + _DAY
        return spans

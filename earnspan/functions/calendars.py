"""Calendar and period arithmetic.

A calendar numbers its periods consecutively. Mapping dates to period numbers, and period numbers to
start dates, is enough to allocate an invoice across periods without joining to a calendar table.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F

from earnspan.functions.money import integer_divide


class Calendar(Protocol):
    """A sequence of contiguous, non-overlapping periods."""

    def number(self, day: Column) -> Column:
        """Return the number of the period containing ``day``."""

    def first_day(self, period_number: Column) -> Column:
        """Return the first day of the given period."""


class CalendarMonths:
    """Gregorian calendar months, numbered from January 1970."""

    def number(self, day: Column) -> Column:
        return (F.year(day) - 1970) * 12 + F.month(day) - 1

    def first_day(self, period_number: Column) -> Column:
        return F.add_months(date_literal(date(1970, 1, 1)), period_number)


@dataclass(frozen=True)
class RepeatingCalendar:
    """A cycle of period lengths, in days, that repeats in both directions from ``anchor``."""

    anchor: date
    lengths: tuple[int, ...]

    def __post_init__(self) -> None:
        if not self.lengths or min(self.lengths) < 1:
            raise ValueError("a calendar needs periods of at least one day")

    def number(self, day: Column) -> Column:
        elapsed_days = F.datediff(day, date_literal(self.anchor))
        cycle, day_in_cycle = _floor_divide(elapsed_days, sum(self.lengths))
        boundaries_crossed = [
            (day_in_cycle >= offset).cast("int") for offset in self._offsets[1:]
        ]
        return sum(boundaries_crossed, cycle * len(self.lengths))

    def first_day(self, period_number: Column) -> Column:
        cycle, period_in_cycle = _floor_divide(period_number, len(self.lengths))
        elapsed_days = cycle * sum(self.lengths) + F.lit(self._offsets)[period_in_cycle]
        return F.date_add(date_literal(self.anchor), elapsed_days)

    @property
    def _offsets(self) -> list[int]:
        return list(accumulate(self.lengths[:-1], initial=0))


MONTHS = CalendarMonths()
MEAN_MONTH_DAYS = 365.25 / 12


def date_literal(day: date) -> Column:
    """Return a date literal that is independent of the time zone."""
    return F.lit(day.isoformat()).cast("date")


def month_of(day: Column | str) -> Column:
    """Truncate ``day`` to the first day of its month."""
    return F.trunc(day, "month")


def months_diff(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``."""
    return MONTHS.number(end) - MONTHS.number(start)


def days_inclusive(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end``, including both."""
    return F.datediff(end, start) + 1


def period_range(start: Column, end: Column, calendar: Calendar = MONTHS) -> Column:
    """Return the period numbers covering ``start`` through ``end``, or null if there are none."""
    start_period = calendar.number(start)
    end_period = calendar.number(end)
    return F.when(start_period <= end_period, F.sequence(start_period, end_period))


def _floor_divide(value: Column, divisor: int) -> tuple[Column, Column]:
    remainder = F.pmod(value, F.lit(divisor))
    return integer_divide(value - remainder, divisor).cast("int"), remainder

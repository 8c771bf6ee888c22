"""Date helpers for request planning and feature building."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_date(c: Column) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(c, "yyyy-MM-dd")


def add_days(c: Column, n) -> Column:
    """The date ``n`` days after ``c``; ``n`` may be a Column."""
    return F.date_add(c, n)


def parse_day(c: Column) -> Column:
    """The calendar day of a ``yyyy-MM-ddTHH:mm:ss`` text: its first ten characters as a date.

    Text that is not a valid day gives NULL instead of failing the job.
    """
    return F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")


def days_between(end: Column, start: Column) -> Column:
    """Whole days from ``start`` to ``end`` (negative if ``end`` is earlier)."""
    return F.datediff(end, start)


def month_name(c: Column) -> Column:
    """The full English month name of a date, e.g. ``June``."""
    return F.date_format(c, "MMMM")

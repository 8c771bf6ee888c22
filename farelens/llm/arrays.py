"""Small helpers for expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_RUN = "[ \\t-\\r]+"


def spare_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` made longer than any column of ``df``, so that helper columns cannot clash with its own."""
    return [name + "_" * max((len(c) for c in df.columns), default=0) for name in names]


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; none for null, empty and blank texts."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_RUN), "")


def runs(items: Column, length: int, body: Callable[..., Column]) -> Column:
    """``body`` of every ``length`` neighbouring items; none if there are fewer."""
    starts = F.when(F.size(items) >= length, F.sequence(F.lit(0), F.size(items) - length)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: body(*(items[i + k] for k in range(length))))

"""Joins that keep frequent values or add what was resolved once per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_frequent(df: DataFrame, key: str, more_than: int = 50, copies: str | None = None) -> DataFrame:
    """Rows whose non-NULL ``key`` occurs in more than ``more_than`` rows (strictly).

    ``copies`` names a column that says how many rows each row stands for.

    Written as a grouped count and a left semi join rather than a count window:
    a window would send every row of a popular key to one task, while the
    count is combined map-side and the surviving keys form a small table that
    adaptive execution broadcasts once it has measured it.
    """
    rows = F.count(F.lit(1)) if copies is None else F.sum(copies)
    frequent = df.where(F.col(key).isNotNull()).groupBy(key).agg(rows.alias("n")).where(F.col("n") > more_than).select(key)
    return df.join(frequent, on=key, how="left_semi")


def enrich_by_key(df: DataFrame, key: str, resolver) -> DataFrame:
    """Resolve each distinct non-NULL ``key`` once and left-join the answers back.

    ``resolver`` maps a DataFrame of distinct keys to a DataFrame with ``key``
    and the added columns (at most one row per key).  However many rows share
    a key, the resolver sees it once, which matters when resolving costs a
    fetch or a parse per key.
    """
    keys = df.where(F.col(key).isNotNull()).select(key).distinct()
    return df.join(resolver(keys), on=key, how="left")

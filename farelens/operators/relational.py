"""Projections, ranges, reshaping, sorts and ranks over any DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep the named columns, in the order given."""
    return df.select(*cols)


def filter_range(df: DataFrame, col: str, above=None, below=None) -> DataFrame:
    """Rows with ``above < col < below``; both bounds strict and optional."""
    c = F.col(col)
    cond = F.lit(True)
    if above is not None:
        cond = cond & (c > F.lit(above))
    if below is not None:
        cond = cond & (c < F.lit(below))
    return df.where(cond)


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL test that also treats floating NaN as missing."""
    c = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def melt(df: DataFrame, ids: list[str], values: list[str], variable: str = "variable", value: str = "value") -> DataFrame:
    """Wide to long: one row per id combination and value column."""
    return df.unpivot(ids, values, variable, value)


def sort_rows(df: DataFrame, by: list[str], ascending: bool | list[bool] = True) -> DataFrame:
    """Full sort with missing values last in both directions."""
    if isinstance(ascending, bool):
        ascending = [ascending] * len(by)
    return df.orderBy(*[F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last() for c, a in zip(by, ascending)])


def head(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in an explicit order."""
    return sort_rows(df, order_by).limit(n)


def top_k(df: DataFrame, by: str, k: int = 5, tie_keys: list[str] | None = None, rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties broken by ``tie_keys`` ascending.

    Spark plans ``orderBy`` + ``limit`` as a per-partition top-k followed by a
    merge of ``k`` rows per partition, so no full sort happens.  The rank is
    attached to the ``k`` survivors only.
    """
    order = [F.col(by).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in (tie_keys or [])]
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_groups(counts: DataFrame, key: str, count_col: str, k: int = 10, ascending: bool = False,
               rank_col: str = "rank") -> DataFrame:
    """The ``k`` most (or least) frequent groups of an aggregate, ties by key ascending."""
    first = F.col(count_col).asc_nulls_last() if ascending else F.col(count_col).desc_nulls_last()
    order = [first, F.col(key).asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_rows(df: DataFrame, by: str, tie_key: str, rank_col: str = "rank", descending: bool = True) -> DataFrame:
    """Rank the rows of a small aggregate by ``by`` (NULLs last), ties by ``tie_key``.

    Only for per-group reports whose row count is the number of groups; a
    global window gathers its input into one task.
    """
    first = F.col(by).desc_nulls_last() if descending else F.col(by).asc_nulls_last()
    w = Window.orderBy(first, F.col(tie_key).asc_nulls_last())
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))


def skip_empty(df: DataFrame, array_col: str) -> DataFrame:
    """Rows whose array ``array_col`` has at least one element (NULL arrays are skipped too)."""
    return df.where(F.coalesce(F.size(F.col(array_col)), F.lit(0)) > 0)


def flatten_records(df: DataFrame, array_col: str, keep: list[str]) -> DataFrame:
    """One row per element of ``array_col`` with the ``keep`` columns; nested fields become columns.

    Struct fields of the elements are expanded recursively and named
    ``parent_child``; arrays inside the elements are kept as arrays.
    """
    rows = df.select(*keep, F.inline(F.col(array_col)))

    def expand(frame: DataFrame) -> DataFrame:
        cols, changed = [], False
        for field in frame.schema.fields:
            if isinstance(field.dataType, T.StructType) and field.name not in keep:
                changed = True
                cols += [F.col(f"`{field.name}`.`{sub.name}`").alias(f"{field.name}_{sub.name}") for sub in field.dataType.fields]
            else:
                cols.append(F.col(f"`{field.name}`"))
        return expand(frame.select(*cols)) if changed else frame

    return expand(rows)

"""Numeric helpers: logs, missing-value handling and error ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """Turn a floating NaN into NULL, so that NaN means missing as it does in pandas."""
    return F.nanvl(c, F.lit(None).cast("double"))


def log_value(c: Column) -> Column:
    """Natural log; NULL for zero, negative or missing input."""
    return F.when(c > 0, F.ln(c))


def map_values(c: Column, mapping: dict) -> Column:
    """Replace values by ``mapping``; a value not in the mapping becomes NULL."""
    out = None
    for key, value in mapping.items():
        out = F.when(c == F.lit(key), F.lit(value)) if out is None else out.when(c == F.lit(key), F.lit(value))
    return out if out is not None else F.lit(None)


def rmse_from_score(c: Column) -> Column:
    """RMSE from a negative-MSE score: ``sqrt(abs(score))``."""
    return F.sqrt(F.abs(c))


def error_ratio(rmse: Column, mean_label: Column) -> Column:
    """RMSE over the mean label; NULL when the mean is zero."""
    return F.try_divide(rmse, mean_label)

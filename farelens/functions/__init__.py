"""Column-to-Column helpers: text folding, markup extraction, dates and numbers."""

from farelens.functions.dates import add_days, days_between, iso_date, month_name, parse_day
from farelens.functions.numbers import error_ratio, log_value, map_values, nan_to_null, rmse_from_score
from farelens.functions.text import (
    ascii_fold,
    carrier_id,
    extract_km,
    first_tag_text,
    is_plain_decimal,
    strip_markup,
)

__all__ = [
    "add_days",
    "ascii_fold",
    "carrier_id",
    "days_between",
    "error_ratio",
    "extract_km",
    "first_tag_text",
    "is_plain_decimal",
    "iso_date",
    "log_value",
    "map_values",
    "month_name",
    "nan_to_null",
    "parse_day",
    "rmse_from_score",
    "strip_markup",
]

"""Request planning: departure dates and the grid of date pairs to ask the fare service for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.dates import add_days, iso_date

def date_series(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, in column ``outbound_date``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("outbound_date")
    )


def request_grid(dates: DataFrame, base_url: str, origin: str, currency: str = "EUR", locale: str = "en-GB",
                 min_stay: int = 7, max_stay: int = 20) -> DataFrame:
    """Every departure date times every stay length, with return date and request URL."""
    grid = dates.select("outbound_date", F.explode(F.sequence(F.lit(min_stay), F.lit(max_stay))).alias("stay"))
    grid = grid.withColumn("inbound_date", add_days(F.col("outbound_date"), F.col("stay")))
    url = F.format_string(
        f"{base_url}/{currency}/{locale}/{origin}/anywhere/%s/%s", iso_date(F.col("outbound_date")),
        iso_date(F.col("inbound_date")),
    )
    return grid.select("outbound_date", "inbound_date", "stay", url.alias("url"))


def page_url(base_url: str, origin: str, iata) -> F.Column:
    """Distance-page URL of an airport: the code in lower case after the origin's path."""
    return F.format_string(f"{base_url}/from-{origin.lower()}/to-%s/", F.lower(iata))

"""Landed airport distance pages: outcome and distance of each page, and the airport lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.text import extract_km, first_tag_text


def page_outcome(status: Column, distance_km: Column) -> Column:
    """``not_found`` for 404, ``http_error`` for another non-200, else ``ok`` or ``parse_error``."""
    return (
        F.when(status == 404, F.lit("not_found"))
        .when(status != 200, F.lit("http_error"))
        .when(distance_km.isNotNull(), F.lit("ok"))
        .otherwise(F.lit("parse_error"))
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Per distinct page: ``page_id, iata, status, fetched_at, outcome, distance_km``.

    The distance is read from the first ``h2`` heading outside comments and
    scripts, on the map side; the HTML itself never crosses a shuffle.
    """
    km = F.when(F.col("status") == 200, extract_km(first_tag_text(F.col("html"), "h2")))
    parsed = pages.select("page_id", "iata", "status", "fetched_at", km.alias("distance_km"))
    parsed = parsed.withColumn("outcome", page_outcome(F.col("status"), F.col("distance_km")))
    return parsed.select("page_id", "iata", "status", "fetched_at", "outcome", "distance_km").distinct()


def airport_lookup(pages: DataFrame) -> DataFrame:
    """One row per airport code: outcome and distance of its latest page (then highest page id)."""
    parsed = parse_pages(pages)
    latest = F.max(F.struct("fetched_at", "page_id", "outcome", "distance_km")).alias("p")
    return parsed.groupBy("iata").agg(latest).select("iata", "p.outcome", "p.distance_km")

"""Fares of trips compared over quote days and over neighbouring departure dates.

A trip is a destination airport with its dates.  The lowest price of each trip
is taken first, combined before the shuffle, so later steps see trips instead
of quotes and repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions.dates import days_between
from farelens.sources.tables import fare_quotes


def priced_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Archived quotes with an airport and a positive price."""
    return fare_quotes(spark, folder).where(F.col("iata").isNotNull() & (F.col("min_price") > 0))


def itinerary_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The cheapest fare of each itinerary on each day it was quoted, against the quote days before.

    ``is_new_low`` marks a fare below all earlier ones, so a first day is none.
    """
    itinerary = ["iata", "outbound_date", "inbound_date"]
    daily = priced_quotes(spark, folder).groupBy(*itinerary, "quote_date").agg(F.min("min_price").alias("cheapest_price"))
    by_day = Window.partitionBy(*itinerary).orderBy("quote_date")
    lowest_before = F.min("cheapest_price").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    return daily.select(
        *itinerary, "quote_date", "cheapest_price",
        F.lag("quote_date").over(by_day).alias("previous_quote_date"),
        F.lag("cheapest_price").over(by_day).alias("previous_price"),
        (F.col("cheapest_price") - F.lag("cheapest_price").over(by_day)).alias("price_change"),
        F.coalesce(F.col("cheapest_price") < lowest_before, F.lit(False)).alias("is_new_low"),
    )


ITINERARY_PRICE_CHANGES_SQL = """
WITH d AS (SELECT iata, outbound_date, inbound_date, quote_date, min(min_price) AS p FROM fare_quotes
           WHERE iata IS NOT NULL AND min_price > 0 GROUP BY ALL)
SELECT iata, outbound_date, inbound_date, quote_date, p AS cheapest_price, lag(quote_date) OVER w AS previous_quote_date,
       lag(p) OVER w AS previous_price, p - lag(p) OVER w AS price_change,
       coalesce(p < min(p) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS is_new_low
FROM d WINDOW w AS (PARTITION BY iata, outbound_date, inbound_date ORDER BY quote_date)
"""


def flexible_date_savings(spark: SparkSession, folder: str, flex_days: int = 3) -> DataFrame:
    """What each trip costs at best if it may leave up to ``flex_days`` days earlier or later and stay as long.

    Every trip is dealt to the departure dates that it can serve, and each date
    takes the cheapest of what it was dealt: of equally cheap trips the one
    nearest in date, then the earlier.  Dates without a trip of their own drop out.
    """
    days = days_between(F.col("inbound_date"), F.col("outbound_date")).cast("int").alias("days_spent")
    trips = priced_quotes(spark, folder).groupBy("iata", days, "outbound_date").agg(F.min("min_price").alias("price"))
    shifts = F.explode(F.sequence(F.lit(-flex_days), F.lit(flex_days))).alias("shift")
    dealt = trips.select("iata", "days_spent", "price", F.col("outbound_date").alias("leaves"), shifts)
    offer = F.struct("price", F.abs("shift").alias("away"), "leaves")
    served = dealt.groupBy("iata", F.date_add("leaves", F.col("shift")).alias("outbound_date"), "days_spent").agg(
        F.min(F.when(F.col("shift") == 0, F.col("price"))).alias("cheapest_price"), F.min(offer).alias("best")
    )
    return served.where("cheapest_price is not null").select(
        "iata", "outbound_date", "days_spent", "cheapest_price", F.col("best.leaves").alias("best_outbound_date"),
        F.col("best.price").alias("best_price"), (F.col("cheapest_price") - F.col("best.price")).alias("saving"),
    )


FLEXIBLE_DATE_SAVINGS_SQL = """
WITH t AS (SELECT iata, outbound_date, CAST(inbound_date - outbound_date AS INTEGER) AS days_spent, min(min_price) AS p
           FROM fare_quotes WHERE iata IS NOT NULL AND min_price > 0 GROUP BY ALL)
SELECT a.iata, a.outbound_date, a.days_spent, a.p AS cheapest_price, b.outbound_date AS best_outbound_date, b.p AS best_price,
       a.p - b.p AS saving
FROM t a JOIN t b ON a.iata = b.iata AND a.days_spent = b.days_spent AND abs(a.outbound_date - b.outbound_date) <= 3
QUALIFY row_number() OVER (PARTITION BY a.iata, a.outbound_date, a.days_spent
                           ORDER BY b.p, abs(a.outbound_date - b.outbound_date), b.outbound_date) = 1
"""


def carrier_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """How often and by how much one carrier undercuts another where both are quoted for the same trip at once.

    The carriers that meet at a request and airport are gathered there, a
    handful each, and paired within that list.
    """
    quotes = priced_quotes(spark, folder).where("carrier_out is not null")
    lowest = quotes.groupBy("request_id", "iata", "carrier_out").agg(F.min("min_price").alias("price"))
    met = lowest.groupBy("request_id", "iata").agg(F.sort_array(F.collect_list(F.struct("carrier_out", "price"))).alias("there"))
    pairs = F.flatten(F.transform(
        "there", lambda a, i: F.transform(
            F.slice("there", i + 2, F.size("there")),
            lambda b: F.struct(a["carrier_out"].alias("carrier_a"), b["carrier_out"].alias("carrier_b"), a["price"].alias("a"), b["price"].alias("b")),
        )
    ))
    return met.where(F.size("there") > 1).select(F.inline(pairs)).groupBy("carrier_a", "carrier_b").agg(
        F.count(F.lit(1)).alias("n_meetings"), F.count_if(F.col("a") < F.col("b")).alias("n_a_cheaper"),
        F.count_if(F.col("b") < F.col("a")).alias("n_b_cheaper"), F.percentile(F.col("a") / F.col("b"), 0.5).alias("median_ratio"),
    )


CARRIER_HEAD_TO_HEAD_SQL = """
WITH l AS (SELECT request_id, iata, carrier_out AS c, min(min_price) AS p FROM fare_quotes
           WHERE iata IS NOT NULL AND carrier_out IS NOT NULL AND min_price > 0 GROUP BY ALL)
SELECT a.c AS carrier_a, b.c AS carrier_b, CAST(count(*) AS BIGINT) AS n_meetings, CAST(count(*) FILTER (a.p < b.p) AS BIGINT) AS n_a_cheaper,
       CAST(count(*) FILTER (b.p < a.p) AS BIGINT) AS n_b_cheaper, quantile_cont(a.p / b.p, 0.5) AS median_ratio
FROM l a JOIN l b ON a.request_id = b.request_id AND a.iata = b.iata AND a.c < b.c GROUP BY 1, 2
"""


def price_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Price distribution by departure date, country and departing carrier, with every subtotal.

    A dimension that a subtotal leaves out is null, which always means all its
    values.  Quotes are reduced to counts of equal prices before the subtotals
    are formed, so their medians need no list of all prices.
    """
    dimensions = ["outbound_date", "country", "carrier_out"]
    quotes = fare_quotes(spark, folder).select("request_id", "quote_id", *dimensions, "min_price").distinct()
    quotes = quotes.where("country is not null and carrier_out is not null and min_price is not null")
    priced = quotes.groupBy(*dimensions, "min_price").agg(F.count(F.lit(1)).alias("copies"))
    price, copies = F.col("min_price"), F.col("copies")
    out = priced.cube(*dimensions).agg(
        F.sum(copies).alias("n_quotes"), F.min(price).alias("min_price"), F.percentile(price, 0.5, copies).alias("median_price"),
        (F.sum(price * copies) / F.sum(copies)).alias("mean_price"), F.max(price).alias("max_price"),
    )
    return out.where("n_quotes is not null")  # the grand total of no rows


PRICE_CUBE_SQL = """
SELECT outbound_date, country, carrier_out, CAST(count(*) AS BIGINT) AS n_quotes, min(min_price) AS min_price,
       quantile_cont(min_price, 0.5) AS median_price, avg(min_price) AS mean_price, max(min_price) AS max_price
FROM (SELECT DISTINCT * FROM fare_quotes) WHERE country IS NOT NULL AND carrier_out IS NOT NULL AND min_price IS NOT NULL
GROUP BY CUBE (outbound_date, country, carrier_out) HAVING count(*) > 0
"""

"""Planning what to ask the fare service for, and how much of the plan has been answered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.plans.landing import USABLE_SQL
from farelens.runtime import land
from farelens.sources.requests import date_series, request_grid
from farelens.sources.responses import is_usable, parse_responses
from farelens.sources.tables import quote_requests, quote_responses

BASE_URL = "https://fares.example.test/v1/browse"
FIRST_DEPARTURE, LAST_DEPARTURE = dt.date(2026, 6, 1), dt.date(2026, 8, 31)
MIN_STAY, MAX_STAY = 7, 20


def plan_fare_requests(spark: SparkSession, folder: str, origin: str = "QBV", currency: str = "EUR",
                       first: dt.date = FIRST_DEPARTURE, last: dt.date = LAST_DEPARTURE) -> DataFrame:
    """Every departure date with every length of stay, its request URL and how often it was planned before.

    The plan is written as a table for the fetch run.  New request ids follow
    the highest one in use, in the order of the plan, so a rerun gives the same ids.
    """
    planned = quote_requests(spark, folder)
    highest = planned.agg(F.coalesce(F.max("request_id"), F.lit(0))).first()[0]
    before = planned.where((F.col("origin") == origin) & (F.col("currency") == currency)).groupBy(
        "outbound_date", "inbound_date").agg(F.count(F.lit(1)).alias("times_planned"))
    grid = request_grid(date_series(spark, first, last), BASE_URL, origin, currency, min_stay=MIN_STAY, max_stay=MAX_STAY)
    number = F.date_diff("outbound_date", F.lit(first)) * (MAX_STAY - MIN_STAY + 1) + F.col("stay") - MIN_STAY + 1
    plan = grid.join(before, ["outbound_date", "inbound_date"], "left").select(
        (F.lit(highest) + number).cast("bigint").alias("request_id"), F.lit(origin).alias("origin"),
        F.lit(currency).alias("currency"), "outbound_date", "inbound_date", "url",
        F.coalesce("times_planned", F.lit(0)).cast("bigint").alias("times_planned"),
    )
    return land(plan, "request_plan")


PLAN_FARE_REQUESTS_SQL = f"""
WITH g AS (
    SELECT CAST(o AS DATE) AS outbound_date, CAST(o + to_days(CAST(s AS INTEGER)) AS DATE) AS inbound_date,
           row_number() OVER (ORDER BY o, s) AS number
    FROM generate_series(TIMESTAMP '{FIRST_DEPARTURE}', TIMESTAMP '{LAST_DEPARTURE}', INTERVAL 1 DAY) AS d(o),
         generate_series({MIN_STAY}, {MAX_STAY}) AS t(s)
), b AS (SELECT outbound_date, inbound_date, count(*) AS n FROM quote_requests
         WHERE origin = 'QBV' AND currency = 'EUR' GROUP BY ALL)
SELECT CAST((SELECT max(request_id) FROM quote_requests) + number AS BIGINT) AS request_id, 'QBV' AS origin, 'EUR' AS currency,
       outbound_date, inbound_date,
       '{BASE_URL}/EUR/en-GB/QBV/anywhere/' || outbound_date || '/' || inbound_date AS url,
       CAST(coalesce(n, 0) AS BIGINT) AS times_planned
FROM g LEFT JOIN b USING (outbound_date, inbound_date)
"""


def request_plan_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Planned date pairs and requests, and how many have a usable answer, per week of departure."""
    parsed = parse_responses(quote_responses(spark, folder))
    # Only filtered once aggregated: a filter on the decoded body would decode it a second time.
    usable = parsed.groupBy("request_id").agg(F.max(is_usable(F.col("status"), F.col("doc"))).alias("usable"))
    answered = usable.where("usable").select("request_id", F.lit(1).alias("answered"))
    pairs = quote_requests(spark, folder).join(answered, "request_id", "left").groupBy("outbound_date", "inbound_date").agg(
        F.count(F.lit(1)).alias("requests"), F.count("answered").alias("answered"))
    week = F.date_trunc("week", "outbound_date").cast("date").alias("departure_week")
    return pairs.groupBy(week).agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count(F.when(F.col("answered") > 0, 1)).alias("n_pairs_answered"),
        F.sum("requests").alias("n_requests"), F.sum("answered").alias("n_requests_answered"),
    ).withColumn("pair_coverage", F.col("n_pairs_answered") / F.col("n_pairs"))


REQUEST_PLAN_COVERAGE_SQL = f"""
WITH a AS (SELECT DISTINCT request_id FROM quote_responses WHERE {USABLE_SQL}),
p AS (SELECT outbound_date, inbound_date, count(*) AS n, count(a.request_id) AS k
      FROM quote_requests r LEFT JOIN a ON a.request_id = r.request_id GROUP BY ALL)
SELECT CAST(date_trunc('week', outbound_date) AS DATE) AS departure_week, count(*) AS n_pairs,
       count(*) FILTER (k > 0) AS n_pairs_answered, CAST(sum(n) AS BIGINT) AS n_requests,
       CAST(sum(k) AS BIGINT) AS n_requests_answered, count(*) FILTER (k > 0) / count(*) AS pair_coverage
FROM p GROUP BY 1
"""

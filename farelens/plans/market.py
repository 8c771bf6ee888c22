"""Market reports over the archived tidy quote table.

Every report counts each distinct quote once: the table holds exact repeated
rows, and rows sharing ``(request_id, quote_id)`` are whole copies, so the
reports project the columns they need and remove repeats on those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions.dates import days_between, month_name
from farelens.functions.text import ascii_fold
from farelens.operators import profile
from farelens.operators.joins import keep_frequent
from farelens.operators.relational import melt, rank_rows, top_groups, top_k
from farelens.runtime import reuse
from farelens.sources.tables import distinct_quotes, fare_quotes

# Default city of quotes_for_city and default carrier left out of the mean of
# carrier medians; both are ordinary parameters.
DEFAULT_CITY = "Meze"
DEFAULT_EXCLUDED_CARRIER = "Boruna Wings"


def _quotes(spark: SparkSession, folder: str, cols: list[str]) -> DataFrame:
    return distinct_quotes(fare_quotes(spark, folder), cols)


def price_histogram(spark: SparkSession, folder: str, bins: int = 100) -> DataFrame:
    """Equal-width histogram of quote prices, empty bins included."""
    return profile.histogram(_quotes(spark, folder, ["min_price"]), "min_price", bins)


def _histogram_sql(values_sql: str, bins: int) -> str:
    return f"""
WITH v AS ({values_sql}),
r AS (SELECT min(x) AS a, max(x) AS b FROM v),
p AS (SELECT CASE WHEN a = b THEN a - 0.5 ELSE a END AS lo,
             (CASE WHEN a = b THEN b + 0.5 ELSE b END - CASE WHEN a = b THEN a - 0.5 ELSE a END) / {bins} AS w
      FROM r),
c AS (SELECT CAST(least(floor((x - lo) / w), {bins - 1}) AS INTEGER) AS bin, count(*) AS n FROM v, p GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * w AS lower, lo + (g.bin + 1) * w AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM range({bins}) g(bin) CROSS JOIN p LEFT JOIN c ON c.bin = g.bin
"""


PRICE_HISTOGRAM_SQL = _histogram_sql(
    "SELECT min_price AS x FROM (SELECT DISTINCT * FROM fare_quotes) WHERE min_price IS NOT NULL", 100
)


def log_price_histogram(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of the natural log of positive prices."""
    q = _quotes(spark, folder, ["min_price"]).where(F.col("min_price") > 0)
    return profile.histogram(q.select(F.ln("min_price").alias("x")), "x", bins)


LOG_PRICE_HISTOGRAM_SQL = _histogram_sql(
    "SELECT ln(min_price) AS x FROM (SELECT DISTINCT * FROM fare_quotes) WHERE min_price > 0", 50
)


def quotes_for_city(spark: SparkSession, folder: str, name: str = DEFAULT_CITY) -> DataFrame:
    """All distinct quotes whose city, accents folded, equals the folded ``name`` exactly.

    The fold runs once per distinct stored spelling; the matching spellings
    then select their quotes with a semi join.
    """
    quotes = distinct_quotes(fare_quotes(spark, folder))
    spellings = quotes.where(F.col("city").isNotNull()).select("city").distinct()
    target = spellings.withColumn("folded", ascii_fold(F.col("city"))).where(
        F.col("folded") == ascii_fold(F.lit(name))
    )
    return quotes.join(target.select("city"), "city", "left_semi").select(*distinct_quotes(quotes).columns)


# The fold in SQL: NFKD keeps base letters of accented ones and expands the
# Latin ligatures U+FB00 to U+FB06 (ff, fi, fl, ffi, ffl, st, st); every other
# non-ASCII character is deleted.
def fold_sql(expr: str) -> str:
    """SQL for the accent fold of ``expr`` on text whose only compatibility characters are the Latin ligatures."""
    lig = expr
    for src, dst in [("ﬀ", "ff"), ("ﬁ", "fi"), ("ﬂ", "fl"), ("ﬃ", "ffi"), ("ﬄ", "ffl"), ("ﬅ", "st"), ("ﬆ", "st")]:
        lig = f"replace({lig}, '{src}', '{dst}')"
    return f"regexp_replace(strip_accents({lig}), '[^\\x00-\\x7F]', '', 'g')"


QUOTES_FOR_CITY_SQL = f"""
SELECT * FROM (SELECT DISTINCT * FROM fare_quotes)
WHERE city IS NOT NULL AND {fold_sql('city')} = {fold_sql("'" + DEFAULT_CITY + "'")}
"""


def cheapest_quote_per_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Per airport, the cheapest positive quote (ties by request then quote id) and the qualifying count.

    The lowest price and count per airport come from a hash aggregate; only
    the rows at that price are joined back (the per-airport table is small
    and broadcast by size), and the tie-break by ids runs over those few rows.
    A single ``min`` over a struct of strings would fall back to sorting all rows.
    """
    q = _quotes(spark, folder, ["iata", "min_price", "outbound_date", "inbound_date", "carrier_out"])
    q = q.where(F.col("iata").isNotNull() & (F.col("min_price") > 0))
    best = q.groupBy("iata").agg(F.min("min_price").alias("best"), F.count(F.lit(1)).cast("bigint").alias("n_quotes"))
    ties = q.join(best, "iata").where(F.col("min_price") == F.col("best"))
    first = F.min(F.struct("request_id", "quote_id", "min_price", "outbound_date", "inbound_date", "carrier_out")).alias("b")
    out = ties.groupBy("iata", "n_quotes").agg(first)
    return out.select(
        "iata", "b.request_id", "b.quote_id", "b.min_price", "b.outbound_date", "b.inbound_date", "b.carrier_out", "n_quotes"
    )


CHEAPEST_QUOTE_PER_DESTINATION_SQL = """
WITH q AS (SELECT * FROM (SELECT DISTINCT * FROM fare_quotes) WHERE iata IS NOT NULL AND min_price > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY iata ORDER BY min_price, request_id, quote_id) AS rn,
             count(*) OVER (PARTITION BY iata) AS n FROM q)
SELECT iata, request_id, quote_id, min_price, outbound_date, inbound_date, carrier_out, CAST(n AS BIGINT) AS n_quotes
FROM r WHERE rn = 1
"""


def price_by_stay_length(spark: SparkSession, folder: str) -> DataFrame:
    """Median price and quote count per length of stay in days."""
    q = _quotes(spark, folder, ["min_price", "outbound_date", "inbound_date"]).where(F.col("min_price").isNotNull())
    q = q.withColumn("days_spent", days_between(F.col("inbound_date"), F.col("outbound_date")).cast("int"))
    return profile.group_median_count(q, "days_spent", "min_price")


PRICE_BY_STAY_LENGTH_SQL = """
SELECT CAST(inbound_date - outbound_date AS INTEGER) AS days_spent,
       quantile_cont(min_price, 0.5) AS median_price, CAST(count(*) AS BIGINT) AS n_quotes
FROM (SELECT DISTINCT * FROM fare_quotes) WHERE min_price IS NOT NULL
GROUP BY 1
"""


def price_by_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Median price per whole week between quote date and departure (quotes before departure only)."""
    q = _quotes(spark, folder, ["min_price", "outbound_date", "quote_date"])
    q = q.where(F.col("min_price").isNotNull() & (F.col("quote_date") <= F.col("outbound_date")))
    q = q.withColumn("lead_week", F.floor(days_between(F.col("outbound_date"), F.col("quote_date")) / 7).cast("int"))
    return profile.group_median_count(q, "lead_week", "min_price")


PRICE_BY_LEAD_TIME_SQL = """
SELECT CAST(floor((outbound_date - quote_date) / 7) AS INTEGER) AS lead_week,
       quantile_cont(min_price, 0.5) AS median_price, CAST(count(*) AS BIGINT) AS n_quotes
FROM (SELECT DISTINCT * FROM fare_quotes)
WHERE min_price IS NOT NULL AND quote_date <= outbound_date
GROUP BY 1
"""


def carrier_mean_price(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price and number of priced quotes per departing carrier, names as stored."""
    q = _quotes(spark, folder, ["carrier_out", "min_price"])
    return profile.group_mean_count(q, "carrier_out", "min_price")


CARRIER_MEAN_PRICE_SQL = """
SELECT carrier_out, avg(min_price) AS mean_price, CAST(count(min_price) AS BIGINT) AS n_prices
FROM (SELECT DISTINCT * FROM fare_quotes) WHERE carrier_out IS NOT NULL
GROUP BY carrier_out
"""


def quotes_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes per folded city, so spellings differing only by accents or Unicode form group together.

    Quotes are counted per stored spelling first; only those distinct
    spellings go through the fold, and their counts are then added up.
    """
    q = _quotes(spark, folder, ["city"]).where(F.col("city").isNotNull())
    per_spelling = q.groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    folded = per_spelling.withColumn("city", ascii_fold(F.col("city")))
    return folded.groupBy("city").agg(F.sum("n").cast("bigint").alias("n_quotes"))


QUOTES_PER_CITY_SQL = f"""
SELECT {fold_sql('city')} AS city, CAST(count(*) AS BIGINT) AS n_quotes
FROM (SELECT DISTINCT * FROM fare_quotes) WHERE city IS NOT NULL
GROUP BY 1
"""


def quotes_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes per destination country, least served first."""
    q = _quotes(spark, folder, ["country"])
    return profile.group_size(q, "country").orderBy("n_quotes", "country")


QUOTES_PER_COUNTRY_SQL = """
SELECT country, CAST(count(*) AS BIGINT) AS n_quotes
FROM (SELECT DISTINCT * FROM fare_quotes) WHERE country IS NOT NULL
GROUP BY country
"""


def country_median_price(spark: SparkSession, folder: str) -> DataFrame:
    """Median price and count of quotes with a departing carrier, per country."""
    q = _quotes(spark, folder, ["country", "min_price", "carrier_out"])
    return profile.group_median_count(q, "country", "min_price", counted="carrier_out")


COUNTRY_MEDIAN_PRICE_SQL = """
SELECT country, quantile_cont(min_price, 0.5) AS median_price, CAST(count(carrier_out) AS BIGINT) AS n_quotes
FROM (SELECT DISTINCT * FROM fare_quotes) WHERE country IS NOT NULL
GROUP BY country
"""


def rank_countries_by_median(spark: SparkSession, folder: str, threshold: int = 50) -> DataFrame:
    """Countries with more than ``threshold`` quotes ranked by median fare, highest first."""
    q = _quotes(spark, folder, ["country", "min_price", "carrier_out"])
    med = q.where(F.col("country").isNotNull()).groupBy("country").agg(
        profile.quantiles(F.col("min_price"), [0.5])[0].alias("median_price"),
        F.count(F.col("carrier_out")).cast("bigint").alias("n_quotes"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    med = med.where(F.col("n_rows") > threshold).drop("n_rows")
    return rank_rows(med, "median_price", "country")


RANK_COUNTRIES_BY_MEDIAN_SQL = """
WITH g AS (
  SELECT country, quantile_cont(min_price, 0.5) AS median_price, CAST(count(carrier_out) AS BIGINT) AS n_quotes
  FROM (SELECT DISTINCT * FROM fare_quotes) WHERE country IS NOT NULL
  GROUP BY country HAVING count(*) > 50)
SELECT *, CAST(row_number() OVER (ORDER BY median_price DESC NULLS LAST, country) AS INTEGER) AS rank FROM g
"""


def carrier_box_stats(spark: SparkSession, folder: str, exact: bool = True) -> DataFrame:
    """Box-plot numbers of prices per departing carrier; no price cap."""
    q = _quotes(spark, folder, ["carrier_out", "min_price"])
    return profile.box_stats(q, "carrier_out", "min_price", exact)


CARRIER_BOX_STATS_SQL = """
WITH v AS (SELECT carrier_out, min_price AS v FROM (SELECT DISTINCT * FROM fare_quotes)
           WHERE carrier_out IS NOT NULL AND min_price IS NOT NULL),
s AS (SELECT carrier_out, CAST(count(*) AS BIGINT) AS n, quantile_cont(v, 0.25) AS q1,
             quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM v GROUP BY carrier_out),
w AS (SELECT s.carrier_out,
             least(min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)), any_value(q1)) AS whisker_low,
             greatest(max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)), any_value(q3)) AS whisker_high
      FROM v JOIN s USING (carrier_out) GROUP BY s.carrier_out)
SELECT s.carrier_out, n, q1, median, q3, whisker_low, whisker_high,
       median - 1.57 * (q3 - q1) / sqrt(n) AS notch_low, median + 1.57 * (q3 - q1) / sqrt(n) AS notch_high,
       CAST((SELECT count(*) FROM v WHERE v.carrier_out = s.carrier_out
             AND (v.v < w.whisker_low OR v.v > w.whisker_high)) AS BIGINT) AS n_outliers
FROM s JOIN w USING (carrier_out)
"""


def frequent_quotes(quotes: DataFrame, threshold: int = 50) -> tuple[DataFrame, DataFrame]:
    """The market-report filters: frequent countries, then frequent carriers among those rows."""
    countries = keep_frequent(quotes, "country", threshold)
    carriers = keep_frequent(countries, "carrier_out", threshold)
    return countries, carriers


def market_report(quotes: DataFrame, threshold: int = 50) -> DataFrame:
    """Carriers with more than ``threshold`` quotes to frequent countries, ranked by median fare.

    The distinct quotes feed two key counts and the final medians, so they
    are computed once and checkpointed.
    """
    _, rows = frequent_quotes(reuse(quotes), threshold)
    med = profile.group_median_count(rows, "carrier_out", "min_price")
    return rank_rows(med, "median_price", "carrier_out")


def market_report_carriers(spark: SparkSession, folder: str, threshold: int = 50, write: bool = True) -> DataFrame:
    """Among well-served destinations, carriers with more than ``threshold`` quotes ranked by median fare.

    The report is small (one row per carrier) and is written as a table.
    """
    from farelens.runtime import land

    report = market_report(_quotes(spark, folder, ["country", "carrier_out", "min_price"]), threshold)
    return land(report, "market_report_carriers") if write else report


MARKET_REPORT_CARRIERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM fare_quotes),
c AS (SELECT * FROM d WHERE country IN (SELECT country FROM d WHERE country IS NOT NULL
                                        GROUP BY country HAVING count(*) > 50)),
k AS (SELECT * FROM c WHERE carrier_out IN (SELECT carrier_out FROM c WHERE carrier_out IS NOT NULL
                                            GROUP BY carrier_out HAVING count(*) > 50)),
g AS (SELECT carrier_out, quantile_cont(min_price, 0.5) AS median_price, CAST(count(*) AS BIGINT) AS n_quotes
      FROM k GROUP BY carrier_out)
SELECT *, CAST(row_number() OVER (ORDER BY median_price DESC NULLS LAST, carrier_out) AS INTEGER) AS rank FROM g
"""


def mean_of_carrier_medians(spark: SparkSession, folder: str, exclude: str | None = DEFAULT_EXCLUDED_CARRIER,
                            threshold: int = 50) -> DataFrame:
    """Plain mean of the market report's carrier medians, leaving out carrier ``exclude``."""
    report = market_report(_quotes(spark, folder, ["country", "carrier_out", "min_price"]), threshold)
    return profile.mean_of_medians(report, "carrier_out", "median_price", exclude)


MEAN_OF_CARRIER_MEDIANS_SQL = f"""
WITH r AS ({MARKET_REPORT_CARRIERS_SQL})
SELECT avg(median_price) AS mean_median, CAST(count(median_price) AS BIGINT) AS n_carriers
FROM r WHERE carrier_out IS DISTINCT FROM '{DEFAULT_EXCLUDED_CARRIER}'
"""


def carrier_stats_long(spark: SparkSession, folder: str, threshold: int = 50) -> DataFrame:
    """The carrier report reshaped to one row per carrier and measure."""
    report = market_report(_quotes(spark, folder, ["country", "carrier_out", "min_price"]), threshold)
    wide = report.select("carrier_out", "median_price", F.col("n_quotes").cast("double").alias("n_quotes"))
    return melt(wide, ["carrier_out"], ["median_price", "n_quotes"])


CARRIER_STATS_LONG_SQL = f"""
WITH r AS ({MARKET_REPORT_CARRIERS_SQL})
SELECT carrier_out, 'median_price' AS variable, median_price AS value FROM r
UNION ALL
SELECT carrier_out, 'n_quotes' AS variable, CAST(n_quotes AS DOUBLE) AS value FROM r
"""


def top_carriers_by_quotes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` departing carriers with the most quotes, ties by name."""
    counts = profile.group_size(_quotes(spark, folder, ["carrier_out"]), "carrier_out")
    return top_groups(counts, "carrier_out", "n_quotes", k).select("rank", "carrier_out", "n_quotes")


TOP_CARRIERS_BY_QUOTES_SQL = """
WITH g AS (SELECT carrier_out, CAST(count(*) AS BIGINT) AS n_quotes
           FROM (SELECT DISTINCT * FROM fare_quotes) WHERE carrier_out IS NOT NULL GROUP BY carrier_out)
SELECT CAST(row_number() OVER (ORDER BY n_quotes DESC, carrier_out) AS INTEGER) AS rank, carrier_out, n_quotes
FROM g ORDER BY rank LIMIT 10
"""


def most_expensive_quotes(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` most expensive quotes, ties by request then quote id."""
    cols = ["min_price", "outbound_date", "inbound_date", "iata", "country", "carrier_out"]
    q = _quotes(spark, folder, cols).where(F.col("min_price").isNotNull())
    top = top_k(q, "min_price", k, ["request_id", "quote_id"])
    return top.select("rank", "request_id", "quote_id", *cols)


MOST_EXPENSIVE_QUOTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY min_price DESC, request_id, quote_id) AS INTEGER) AS rank,
       request_id, quote_id, min_price, outbound_date, inbound_date, iata, country, carrier_out
FROM (SELECT DISTINCT * FROM fare_quotes) WHERE min_price IS NOT NULL
ORDER BY rank LIMIT 5
"""


def direct_flight_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, median price of direct and of connecting quotes and their ratio, in one aggregate."""
    q = _quotes(spark, folder, ["country", "direct", "min_price"])
    q = q.where(F.col("country").isNotNull() & F.col("direct").isNotNull() & F.col("min_price").isNotNull())
    out = q.groupBy("country").agg(
        profile.quantiles(F.when(F.col("direct"), F.col("min_price")), [0.5])[0].alias("median_direct"),
        profile.quantiles(F.when(~F.col("direct"), F.col("min_price")), [0.5])[0].alias("median_connecting"),
        F.count(F.when(F.col("direct"), 1)).cast("bigint").alias("n_direct"),
        F.count(F.when(~F.col("direct"), 1)).cast("bigint").alias("n_connecting"),
    )
    premium = F.when(F.col("median_connecting") != 0, F.col("median_direct") / F.col("median_connecting"))
    return out.withColumn("premium", premium)


DIRECT_FLIGHT_PREMIUM_SQL = """
SELECT country,
       quantile_cont(min_price, 0.5) FILTER (WHERE direct) AS median_direct,
       quantile_cont(min_price, 0.5) FILTER (WHERE NOT direct) AS median_connecting,
       CAST(count(*) FILTER (WHERE direct) AS BIGINT) AS n_direct,
       CAST(count(*) FILTER (WHERE NOT direct) AS BIGINT) AS n_connecting,
       CASE WHEN quantile_cont(min_price, 0.5) FILTER (WHERE NOT direct) <> 0
            THEN quantile_cont(min_price, 0.5) FILTER (WHERE direct)
                 / quantile_cont(min_price, 0.5) FILTER (WHERE NOT direct) END AS premium
FROM (SELECT DISTINCT * FROM fare_quotes)
WHERE country IS NOT NULL AND direct IS NOT NULL AND min_price IS NOT NULL
GROUP BY country
"""


def departure_month_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Median, mean and count of prices per month of departure."""
    q = _quotes(spark, folder, ["min_price", "outbound_date"]).where(F.col("min_price").isNotNull())
    q = q.withColumn("month_leaving", month_name(F.col("outbound_date")))
    return q.groupBy("month_leaving").agg(
        profile.quantiles(F.col("min_price"), [0.5])[0].alias("median_price"),
        F.avg("min_price").alias("mean_price"),
        F.count(F.lit(1)).cast("bigint").alias("n_quotes"),
    )


DEPARTURE_MONTH_PRICES_SQL = """
SELECT strftime(outbound_date, '%B') AS month_leaving, quantile_cont(min_price, 0.5) AS median_price,
       avg(min_price) AS mean_price, CAST(count(*) AS BIGINT) AS n_quotes
FROM (SELECT DISTINCT * FROM fare_quotes) WHERE min_price IS NOT NULL
GROUP BY 1
"""


def carrier_destination_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per departing carrier, distinct airports, distinct countries and quote count."""
    q = _quotes(spark, folder, ["carrier_out", "iata", "country"]).where(F.col("carrier_out").isNotNull())
    return q.groupBy("carrier_out").agg(
        F.count_distinct("iata").cast("bigint").alias("n_airports"),
        F.count_distinct("country").cast("bigint").alias("n_countries"),
        F.count(F.lit(1)).cast("bigint").alias("n_quotes"),
    )


CARRIER_DESTINATION_COVERAGE_SQL = """
SELECT carrier_out, CAST(count(DISTINCT iata) AS BIGINT) AS n_airports,
       CAST(count(DISTINCT country) AS BIGINT) AS n_countries, CAST(count(*) AS BIGINT) AS n_quotes
FROM (SELECT DISTINCT * FROM fare_quotes) WHERE carrier_out IS NOT NULL
GROUP BY carrier_out
"""


def route_price_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per airport, extremes, quartiles and count of positive prices, and max over min."""
    q = _quotes(spark, folder, ["iata", "min_price"]).where(F.col("iata").isNotNull() & (F.col("min_price") > 0))
    qs = profile.quantiles(F.col("min_price"), profile.QUARTILES)
    out = q.groupBy("iata").agg(
        F.min("min_price").alias("min_price"),
        qs.alias("q"),
        F.max("min_price").alias("max_price"),
        F.count(F.lit(1)).cast("bigint").alias("n_quotes"),
    )
    return out.select(
        "iata", "min_price", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
        "max_price", "n_quotes", (F.col("max_price") / F.col("min_price")).alias("spread_ratio"),
    )


ROUTE_PRICE_SPREAD_SQL = """
SELECT iata, min(min_price) AS min_price, quantile_cont(min_price, 0.25) AS p25,
       quantile_cont(min_price, 0.5) AS p50, quantile_cont(min_price, 0.75) AS p75,
       max(min_price) AS max_price, CAST(count(*) AS BIGINT) AS n_quotes,
       max(min_price) / min(min_price) AS spread_ratio
FROM (SELECT DISTINCT * FROM fare_quotes) WHERE iata IS NOT NULL AND min_price > 0
GROUP BY iata
"""


def approx_carrier_median_price(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median price per carrier from a bounded-memory sketch, with the exact count.

    The sketch keeps about ``accuracy`` entries per group whatever its size,
    so a carrier holding a third of all quotes costs no more memory than a
    small one; its rank error is at most ``n / accuracy``.
    """
    q = _quotes(spark, folder, ["carrier_out", "min_price"])
    q = q.where(F.col("carrier_out").isNotNull() & F.col("min_price").isNotNull())
    return q.groupBy("carrier_out").agg(
        F.percentile_approx("min_price", 0.5, accuracy).alias("approx_median"),
        F.count(F.lit(1)).cast("bigint").alias("n_quotes"),
    )


def approx_distinct_routes(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct routes (airport and date pair) per carrier, with the exact quote count."""
    q = _quotes(spark, folder, ["carrier_out", "iata", "outbound_date", "inbound_date"])
    q = q.where(F.col("carrier_out").isNotNull() & F.col("iata").isNotNull())
    route = F.struct("iata", "outbound_date", "inbound_date")
    return q.groupBy("carrier_out").agg(
        F.approx_count_distinct(route, rsd).cast("bigint").alias("n_routes"),
        F.count(F.lit(1)).cast("bigint").alias("n_quotes"),
    )


def approx_describe_prices(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Exact count, mean and extremes of prices with sketch-based quartiles, in one pass."""
    q = _quotes(spark, folder, ["min_price"]).where(F.col("min_price").isNotNull())
    qs = F.percentile_approx("min_price", F.array(*[F.lit(p) for p in profile.QUARTILES]), accuracy)
    out = q.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("min_price").alias("mean"),
        F.min("min_price").alias("min"), qs.alias("q"), F.max("min_price").alias("max"),
    )
    return out.select("n", "mean", "min", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p75"), "max")


def route_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Median price and quote count per destination airport and whole week of booking lead time.

    Shows how each route's fare moves as departure nears; quotes dated after
    departure are left out.
    """
    q = _quotes(spark, folder, ["iata", "min_price", "outbound_date", "quote_date"])
    q = q.where(F.col("iata").isNotNull() & F.col("min_price").isNotNull() & (F.col("quote_date") <= F.col("outbound_date")))
    q = q.withColumn("lead_week", F.floor(days_between(F.col("outbound_date"), F.col("quote_date")) / 7).cast("int"))
    return q.groupBy("iata", "lead_week").agg(
        profile.quantiles(F.col("min_price"), [0.5])[0].alias("median_price"),
        F.count(F.lit(1)).cast("bigint").alias("n_quotes"),
    )


ROUTE_PRICE_TREND_SQL = """
SELECT iata, CAST(floor((outbound_date - quote_date) / 7) AS INTEGER) AS lead_week,
       quantile_cont(min_price, 0.5) AS median_price, CAST(count(*) AS BIGINT) AS n_quotes
FROM (SELECT DISTINCT * FROM fare_quotes)
WHERE iata IS NOT NULL AND min_price IS NOT NULL AND quote_date <= outbound_date
GROUP BY 1, 2
"""


def carrier_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Each departing carrier's share of the quotes to each destination country, ranked within the country.

    Quotes are counted per (country, carrier) with a map-side combined
    aggregate; the ranking window then runs over that small table, one
    partition per country, never over quote rows.
    """
    q = _quotes(spark, folder, ["country", "carrier_out"])
    q = q.where(F.col("country").isNotNull() & F.col("carrier_out").isNotNull())
    counts = q.groupBy("country", "carrier_out").agg(F.count(F.lit(1)).cast("bigint").alias("n_quotes"))
    by_country = Window.partitionBy("country")
    ranked = Window.partitionBy("country").orderBy(F.col("n_quotes").desc(), F.col("carrier_out"))
    return counts.select(
        "country", "carrier_out", "n_quotes",
        (F.col("n_quotes") / F.sum("n_quotes").over(by_country)).alias("share"),
        F.row_number().over(ranked).cast("int").alias("rank"),
    )


CARRIER_SHARE_BY_COUNTRY_SQL = """
WITH c AS (SELECT country, carrier_out, count(*) AS n FROM (SELECT DISTINCT * FROM fare_quotes)
           WHERE country IS NOT NULL AND carrier_out IS NOT NULL GROUP BY 1, 2)
SELECT country, carrier_out, CAST(n AS BIGINT) AS n_quotes, n / sum(n) OVER (PARTITION BY country) AS share,
       CAST(row_number() OVER (PARTITION BY country ORDER BY n DESC, carrier_out) AS INTEGER) AS rank
FROM c
"""

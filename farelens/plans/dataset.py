"""Archived and newly landed quotes together: the analysis dataset, conformed names, changes between rounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farelens.functions.text import ascii_fold
from farelens.plans.distances import AIRPORT_LOOKUP_QUERY, MAX_BROADCAST_AIRPORTS
from farelens.plans.landing import INGEST_TIDY_QUOTES_SQL, UPSERT_TIDY_QUOTES_SQL, USABLE_SQL, decode_landings, latest_of_each_request, upsert_tidy_quotes
from farelens.plans.market import fold_sql
from farelens.runtime import land
from farelens.sources.pages import airport_lookup
from farelens.sources.tables import QUOTE_COLUMNS, distance_pages, fare_quotes, quote_responses


def _folded(quotes: DataFrame) -> DataFrame:
    return quotes.withColumns({c: ascii_fold(F.col(c)) for c in ("city", "country")})


def build_market_dataset(spark: SparkSession, folder: str, threshold: int = 50) -> DataFrame:
    """Merged quotes of well-served countries and carriers, with the distance of each airport.

    The three filters run in one pass that writes the dataset to a new path.
    Spark counts what each of them leaves along the way, and the counts are
    written beside it.
    """
    merged = land(_folded(upsert_tidy_quotes(spark, folder)), "merged_quotes")

    def frequent(rows: DataFrame, key: str) -> DataFrame:
        """The values of ``key`` in more than ``threshold`` rows, written so that Spark knows how few they are."""
        return land(rows.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > threshold).select(key), f"frequent_{key}")

    countries = frequent(merged, "country")
    served = merged.join(countries, "country", "left_semi")
    carriers = frequent(served, "carrier_out")
    known = land(airport_lookup(distance_pages(spark, folder)).where("outcome = 'ok'").select("iata", "distance_km"), "known_distances")
    airports = F.broadcast(known) if known.count() <= MAX_BROADCAST_AIRPORTS else known

    steps = {name: Observation(name) for name in ("frequent countries", "frequent carriers", "known distances")}
    count = F.count(F.lit(1)).alias("n_rows")
    rows = served.observe(steps["frequent countries"], count)
    rows = rows.join(carriers, "carrier_out", "left_semi").observe(steps["frequent carriers"], count)
    rows = rows.join(airports, "iata").observe(steps["known distances"], count)
    dataset = land(rows.select(*QUOTE_COLUMNS, "source", "distance_km"), "market_dataset")
    left = [(i + 1, name, seen.get["n_rows"]) for i, (name, seen) in enumerate(steps.items())]
    land(spark.createDataFrame(left, "step int, filter string, n_rows bigint"), "market_dataset_counts")
    return dataset


BUILD_MARKET_DATASET_SQL = f"""
WITH m AS (SELECT * REPLACE ({fold_sql('city')} AS city, {fold_sql('country')} AS country) FROM ({UPSERT_TIDY_QUOTES_SQL})),
a AS (SELECT * FROM m WHERE country IN (SELECT country FROM m WHERE country IS NOT NULL GROUP BY 1 HAVING count(*) > 50)),
b AS (SELECT * FROM a WHERE carrier_out IN (SELECT carrier_out FROM a WHERE carrier_out IS NOT NULL GROUP BY 1 HAVING count(*) > 50))
SELECT b.*, l.distance_km FROM b JOIN ({AIRPORT_LOOKUP_QUERY}) l USING (iata) WHERE l.outcome = 'ok'
"""


def _commonest(values: DataFrame, key: str, value: str) -> DataFrame:
    """The most frequent ``value`` of each ``key``, of equally frequent ones the first in code-point order."""
    counted = values.where(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key, value).count()
    return counted.groupBy(key).agg(F.min_by(value, F.struct(-F.col("count"), F.col(value))).alias(value))


def carrier_key(name: Column) -> Column:
    """What all spellings of a carrier that differ in case or outer spaces share."""
    return F.lower(F.trim(name))


def conform_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Merged quotes in which each carrier and each airport's city and country has one spelling, the commonest.

    Written to a new path.  Spellings are counted first; the few that are left
    are joined back, so no quotes are gathered by carrier or airport.
    """
    merged = land(_folded(upsert_tidy_quotes(spark, folder)), "merged_quotes")
    names = merged.select(F.explode(F.array("carrier_out", "carrier_in")).alias("name"))
    spelt = land(_commonest(names.select(carrier_key(F.col("name")).alias("key"), F.trim("name").alias("name")), "key", "name"), "carrier_spellings")
    rows = merged
    for leg in ("carrier_out", "carrier_in"):
        one = spelt.select(F.col("key").alias("_key"), F.col("name").alias("_name"))
        rows = rows.join(one, carrier_key(F.col(leg)) == F.col("_key"), "left").withColumn(leg, F.col("_name")).drop("_key", "_name")
    for place in ("city", "country"):
        one = land(_commonest(merged, "iata", place).withColumnRenamed(place, "_place"), f"airport_{place}")
        rows = rows.join(one, "iata", "left").withColumn(place, F.when(F.col("iata").isNull(), F.col(place)).otherwise(F.col("_place"))).drop("_place")
    return land(rows.select(*QUOTE_COLUMNS, "source"), "conformed_quotes")


def _conform_sql() -> str:
    best = lambda key, value, rows: (f"SELECT {key} AS k, {value} AS v FROM ({rows}) WHERE {key} IS NOT NULL AND {value} IS NOT NULL "
                                     f"GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY k ORDER BY count(*) DESC, v) = 1")
    return f"""
WITH m AS (SELECT * REPLACE ({fold_sql('city')} AS city, {fold_sql('country')} AS country) FROM ({UPSERT_TIDY_QUOTES_SQL})),
n AS ({best("lower(trim(c))", "trim(c)", "SELECT carrier_out AS c FROM m UNION ALL SELECT carrier_in FROM m")}),
ci AS ({best("iata", "city", "SELECT iata, city FROM m")}), co AS ({best("iata", "country", "SELECT iata, country FROM m")})
SELECT m.* REPLACE (CASE WHEN iata IS NULL THEN city ELSE ci.v END AS city, CASE WHEN iata IS NULL THEN country ELSE co.v END AS country,
                    o.v AS carrier_out, i.v AS carrier_in)
FROM m LEFT JOIN n o ON lower(trim(m.carrier_out)) = o.k LEFT JOIN n i ON lower(trim(m.carrier_in)) = i.k
LEFT JOIN ci ON m.iata = ci.k LEFT JOIN co ON m.iata = co.k
"""


CONFORM_QUOTES_SQL = _conform_sql()


def compare_collection_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Which destinations appeared, vanished or changed price in every request that was fetched again.

    Archived and landed prices are told apart by which of two columns they
    fill, so one aggregate by request and airport compares both rounds.
    """
    current = land(latest_of_each_request(decode_landings(quote_responses(spark, folder))), "current_landings")
    archive = fare_quotes(spark, folder)
    again = archive.select("request_id").distinct().join(current.select("request_id").distinct(), "request_id")
    none = F.lit(None).cast("double")
    both = archive.select("request_id", "iata", F.col("min_price").alias("archived"), none.alias("landed")).unionByName(
        current.where("is_quote").select("request_id", "iata", none.alias("archived"), F.col("min_price").alias("landed"))
    )
    priced = both.where("iata is not null and coalesce(archived, landed) > 0").join(again, "request_id", "left_semi")
    prices = priced.groupBy("request_id", "iata").agg(F.min("archived").alias("archived_price"), F.min("landed").alias("landed_price"))
    change = F.col("landed_price") - F.col("archived_price")
    return prices.select(
        "request_id", "iata", "archived_price", "landed_price", change.alias("price_change"),
        F.when(F.col("archived_price").isNull(), "added").when(F.col("landed_price").isNull(), "removed")
        .when(change < 0, "cheaper").when(change > 0, "dearer").otherwise("same").alias("change"),
    )


COMPARE_COLLECTION_ROUNDS_SQL = f"""
WITH c AS (SELECT DISTINCT request_id FROM (SELECT DISTINCT * FROM quote_responses) WHERE {USABLE_SQL}),
k AS (SELECT DISTINCT request_id FROM fare_quotes WHERE request_id IN (SELECT request_id FROM c)),
a AS (SELECT request_id, iata, min(min_price) AS p FROM fare_quotes WHERE iata IS NOT NULL AND min_price > 0 GROUP BY ALL),
l AS (SELECT request_id, iata, min(min_price) AS p FROM ({INGEST_TIDY_QUOTES_SQL}) WHERE iata IS NOT NULL AND min_price > 0 GROUP BY ALL)
SELECT request_id, iata, a.p AS archived_price, l.p AS landed_price, l.p - a.p AS price_change,
       CASE WHEN a.p IS NULL THEN 'added' WHEN l.p IS NULL THEN 'removed' WHEN l.p < a.p THEN 'cheaper' WHEN l.p > a.p THEN 'dearer' ELSE 'same' END AS change
FROM a FULL JOIN l USING (request_id, iata) WHERE request_id IN (SELECT request_id FROM k)
"""

"""Distance enrichment: airport pages to a distance lookup, joined to the quotes.

Each airport's page is resolved once, however many quotes fly there; the
lookup has one row per airport and is joined to the quotes by broadcast after
its size has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.numbers import log_value
from farelens.functions.text import COMMENT_PATTERN, ENTITIES, KM_PATTERN, PLAIN_DECIMAL_PATTERN, SCRIPT_PATTERN, STYLE_PATTERN, TAG_PATTERN
from farelens.operators import profile
from farelens.runtime import new_path, reuse
from farelens.sources.files import LOOKUP_SCHEMA, read_lookup, write_lookup
from farelens.sources.pages import airport_lookup, parse_pages
from farelens.sources.tables import QUOTE_COLUMNS, distance_pages, distinct_quotes, fare_quotes

# Largest lookup joined by broadcast; beyond it the join shuffles both sides.
MAX_BROADCAST_AIRPORTS = 200_000


def parse_distance_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Distance in km and outcome of every distinct landed airport page."""
    return parse_pages(distance_pages(spark, folder)).select("page_id", "iata", "status", "outcome", "distance_km")


def _page_text_sql(html: str) -> str:
    body = html
    for pattern in (COMMENT_PATTERN, SCRIPT_PATTERN, STYLE_PATTERN):
        body = f"regexp_replace({body}, '{pattern}', '', 'g')"
    return body


def _distance_sql(body: str) -> str:
    element = r"(?is)<h2\b[^>]*>(.*?)</h2\s*>"
    text = f"regexp_replace(regexp_extract({body}, '{element}', 1), '{TAG_PATTERN}', '', 'g')"
    for ref, rep in ENTITIES:
        text = f"replace({text}, '{ref}', '{rep.replace(chr(39), chr(39) * 2)}')"
    joined = f"array_to_string(regexp_extract_all(CASE WHEN regexp_matches({body}, '{element}') THEN {text} END, '{KM_PATTERN}', 1), ' ')"
    trimmed = f"regexp_replace({joined}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_matches({trimmed}, '{PLAIN_DECIMAL_PATTERN}') THEN CAST({trimmed} AS DOUBLE) END"


PAGE_OUTCOMES_QUERY = f"""
SELECT DISTINCT page_id, iata, status, fetched_at,
       CASE WHEN status = 404 THEN 'not_found' WHEN status <> 200 THEN 'http_error'
            WHEN d IS NOT NULL THEN 'ok' ELSE 'parse_error' END AS outcome,
       CASE WHEN status = 200 THEN d END AS distance_km
FROM (SELECT *, {_distance_sql('body')} AS d FROM (SELECT *, {_page_text_sql('html')} AS body FROM distance_pages))
"""

PARSE_DISTANCE_PAGES_SQL = f"SELECT page_id, iata, status, outcome, distance_km FROM ({PAGE_OUTCOMES_QUERY})"

AIRPORT_LOOKUP_QUERY = f"""
SELECT iata, arg_max(outcome, (fetched_at, page_id)) AS outcome, arg_max(distance_km, (fetched_at, page_id)) AS distance_km
FROM ({PAGE_OUTCOMES_QUERY}) GROUP BY iata
"""

ENRICHED_QUOTES_QUERY = f"""
SELECT q.*, l.distance_km FROM (SELECT DISTINCT * FROM fare_quotes) q JOIN ({AIRPORT_LOOKUP_QUERY}) l USING (iata)
WHERE l.outcome = 'ok'
"""


def join_known_distances(quotes: DataFrame, lookup: DataFrame, max_broadcast: int = MAX_BROADCAST_AIRPORTS) -> DataFrame:
    """Inner join of quotes to airports with a known distance.

    ``lookup`` must be a landed table (cheap to count).  It is broadcast when
    its row count is within ``max_broadcast``; a larger one is joined by
    shuffling both sides.
    """
    known = lookup.where(F.col("outcome") == "ok").select("iata", "distance_km")
    side = F.broadcast(known) if known.count() <= max_broadcast else known
    return quotes.join(side, "iata").select(*QUOTE_COLUMNS, "distance_km")


def enrich(quotes: DataFrame, pages: DataFrame, lookup_path: str | None = None,
           table_path: str | None = None) -> DataFrame:
    """Distinct quotes whose airport has a known distance, with ``distance_km`` added.

    The per-airport lookup (with its outcome) is written first when
    ``lookup_path`` is given, and the enriched table to ``table_path`` -- a
    new path, never over the input.
    """
    spark = quotes.sparkSession
    lookup = airport_lookup(pages)
    if lookup_path is not None:
        lookup.write.mode("errorifexists").parquet(lookup_path)
        lookup = spark.read.parquet(lookup_path)
    out = join_known_distances(distinct_quotes(quotes), lookup)
    if table_path is None:
        return out
    out.write.mode("errorifexists").parquet(table_path)
    return spark.read.parquet(table_path)


def enriched_quotes(spark: SparkSession, folder: str, write: bool = True) -> DataFrame:
    """The enriched quote table of ``folder``, written with its lookup unless ``write`` is False."""
    quotes, pages = fare_quotes(spark, folder), distance_pages(spark, folder)
    if not write:
        return enrich(quotes, pages, new_path(spark, "airport_distances"))
    return enrich(quotes, pages, new_path(spark, "airport_distances"), new_path(spark, "enriched_quotes"))


def enrich_quote_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each airport's distance once, join it to the quotes and keep quotes with a known distance."""
    return enriched_quotes(spark, folder)


ENRICH_QUOTE_DISTANCES_SQL = ENRICHED_QUOTES_QUERY


def distance_histogram(spark: SparkSession, folder: str, bins: int = 100) -> DataFrame:
    """Equal-width histogram of the distance of each enriched quote."""
    return profile.histogram(enriched_quotes(spark, folder, write=False), "distance_km", bins)


def _hist_sql(values: str, bins: int) -> str:
    from farelens.plans.market import _histogram_sql

    return _histogram_sql(values, bins)


DISTANCE_HISTOGRAM_SQL = _hist_sql(f"SELECT distance_km AS x FROM ({ENRICHED_QUOTES_QUERY})", 100)


def price_distance_density(spark: SparkSession, folder: str, x_bins: int = 20, y_bins: int = 20) -> DataFrame:
    """Cell counts of log price against distance: the tabular price-distance scatter plot."""
    rows = enriched_quotes(spark, folder, write=False).where(F.col("min_price") > 0)
    rows = rows.select("distance_km", log_value(F.col("min_price")).alias("log_price"))
    return profile.histogram2d(rows, "distance_km", "log_price", x_bins, y_bins)


PRICE_DISTANCE_DENSITY_SQL = f"""
WITH v AS (SELECT distance_km AS x, ln(min_price) AS y FROM ({ENRICHED_QUOTES_QUERY}) WHERE min_price > 0),
r AS (SELECT min(x) AS xa, max(x) AS xb, min(y) AS ya, max(y) AS yb FROM v),
p AS (SELECT CASE WHEN xa = xb THEN xa - 0.5 ELSE xa END AS xlo, CASE WHEN xa = xb THEN xb + 0.5 ELSE xb END AS xhi,
             CASE WHEN ya = yb THEN ya - 0.5 ELSE ya END AS ylo, CASE WHEN ya = yb THEN yb + 0.5 ELSE yb END AS yhi FROM r)
SELECT CAST(least(floor((x - xlo) / ((xhi - xlo) / 20)), 19) AS INTEGER) AS x_bin,
       CAST(least(floor((y - ylo) / ((yhi - ylo) / 20)), 19) AS INTEGER) AS y_bin, CAST(count(*) AS BIGINT) AS n
FROM v, p GROUP BY 1, 2
"""


def distance_band_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Countries in the two long-haul bands (10,000 to 15,000 km and over 15,000 km), bounds strict."""
    rows = enriched_quotes(spark, folder, write=False).select("country", "distance_km")
    mid = (F.col("distance_km") > 10000) & (F.col("distance_km") < 15000)
    far = F.col("distance_km") > 15000
    sets = rows.agg(
        F.sort_array(F.collect_set(F.when(mid, F.col("country")))).alias("between_10000_15000"),
        F.sort_array(F.collect_set(F.when(far, F.col("country")))).alias("over_15000"),
    )
    bands = F.array(
        F.struct(F.lit("between_10000_15000").alias("band"), F.col("between_10000_15000").alias("c")),
        F.struct(F.lit("over_15000").alias("band"), F.col("over_15000").alias("c")),
    )
    return sets.select(F.inline(bands)).select(
        "band", F.array_join("c", ", ").alias("countries"), F.size("c").cast("bigint").alias("n_countries")
    )


DISTANCE_BAND_COUNTRIES_SQL = f"""
WITH e AS ({ENRICHED_QUOTES_QUERY}),
b AS (SELECT 'between_10000_15000' AS band UNION ALL SELECT 'over_15000'),
c AS (SELECT DISTINCT CASE WHEN distance_km > 10000 AND distance_km < 15000 THEN 'between_10000_15000'
                           WHEN distance_km > 15000 THEN 'over_15000' END AS band, country
      FROM e WHERE country IS NOT NULL)
SELECT b.band, coalesce(string_agg(c.country, ', ' ORDER BY c.country), '') AS countries,
       CAST(count(c.country) AS BIGINT) AS n_countries
FROM b LEFT JOIN c USING (band) GROUP BY b.band
"""


def price_per_km_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Median price per kilometre per destination country, from quotes with a resolved distance."""
    rows = enriched_quotes(spark, folder, write=False)
    rows = rows.where(F.col("country").isNotNull() & F.col("min_price").isNotNull() & (F.col("distance_km") > 0))
    rows = reuse(rows.select("country", (F.col("min_price") / F.col("distance_km")).alias("price_per_km")))
    return profile.group_median_of_distinct(rows, "country", "price_per_km", "median_price_per_km")


PRICE_PER_KM_BY_COUNTRY_SQL = f"""
SELECT country, quantile_cont(min_price / distance_km, 0.5) AS median_price_per_km, CAST(count(*) AS BIGINT) AS n_quotes
FROM ({ENRICHED_QUOTES_QUERY}) WHERE country IS NOT NULL AND min_price IS NOT NULL AND distance_km > 0
GROUP BY country
"""


def unresolved_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Quoted airports without a resolved distance, with the reason and the quotes they lose."""
    airports = profile.group_size(distinct_quotes(fare_quotes(spark, folder), ["iata"]), "iata")
    lookup = airport_lookup(distance_pages(spark, folder)).select("iata", "outcome")
    out = airports.join(lookup, "iata", "left").select(
        "iata", F.coalesce("outcome", F.lit("not_fetched")).alias("outcome"), "n_quotes"
    )
    return out.where(F.col("outcome") != "ok")


UNRESOLVED_AIRPORTS_SQL = f"""
SELECT a.iata, coalesce(l.outcome, 'not_fetched') AS outcome, CAST(a.n AS BIGINT) AS n_quotes
FROM (SELECT iata, count(*) AS n FROM (SELECT DISTINCT * FROM fare_quotes) WHERE iata IS NOT NULL GROUP BY iata) a
LEFT JOIN ({AIRPORT_LOOKUP_QUERY}) l USING (iata)
WHERE coalesce(l.outcome, 'not_fetched') <> 'ok'
"""


def distance_lookup_map(spark: SparkSession, folder: str) -> DataFrame:
    """The known airport distances folded into one code-to-kilometres map (one row per airport at most)."""
    lookup = airport_lookup(distance_pages(spark, folder)).where(F.col("outcome") == "ok")
    return profile.lookup_map(lookup, "iata", "distance_km")


DISTANCE_LOOKUP_MAP_SQL = f"""
SELECT coalesce(map_from_entries(list(struct_pack(k := iata, v := distance_km))), MAP {{}}) AS lookup,
       CAST(count(*) AS BIGINT) AS n_keys
FROM ({AIRPORT_LOOKUP_QUERY}) WHERE outcome = 'ok'
"""


def save_distance_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Save the airport-to-distance lookup as JSON lines and load it back with a declared schema."""
    lookup = airport_lookup(distance_pages(spark, folder))
    rows = lookup.select("iata", F.when(F.col("outcome") == "ok", F.col("distance_km")).alias("distance_km"))
    path = new_path(spark, "distance_lookup_json")
    write_lookup(rows, path, "json")
    return read_lookup(spark, path, LOOKUP_SCHEMA, "json")


SAVE_DISTANCE_LOOKUP_SQL = f"""
SELECT iata, CASE WHEN outcome = 'ok' THEN distance_km END AS distance_km FROM ({AIRPORT_LOOKUP_QUERY})
"""

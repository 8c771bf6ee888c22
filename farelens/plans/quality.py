"""Profiles and quality checks of the archived tidy quote table.

Shape, schema, null and duplicate reports look at the table as stored,
repeated rows included; summaries of values count each distinct quote once.
The cleaning jobs write what they produce: a quarantine and a clean table, a
de-duplicated table, and a CSV hand-over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators import profile
from farelens.operators.joins import keep_frequent
from farelens.runtime import land, new_path, reuse
from farelens.sources.files import read_csv, write_csv
from farelens.sources.tables import FARE_QUOTES_SCHEMA, QUOTE_COLUMNS, distinct_quotes, fare_quotes

TEXT_COLUMNS = ["city", "country", "iata", "carrier_out", "carrier_in"]


def quote_table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row count (repeats included) and column count of the tidy quote table."""
    return profile.table_shape(fare_quotes(spark, folder))


QUOTE_TABLE_SHAPE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(12 AS INTEGER) AS n_columns FROM fare_quotes
"""


def schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Column names and simple type names of the tidy quote table in table order."""
    return profile.schema_report(fare_quotes(spark, folder))


SCHEMA_REPORT_SQL = """
SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name,
       CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'DATE' THEN 'date' WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END AS spark_type
FROM (DESCRIBE fare_quotes)
"""


def describe_numeric_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample std, extremes and interpolated quartiles of distinct quotes' prices."""
    return profile.describe_numeric(distinct_quotes(fare_quotes(spark, folder), ["min_price"]), ["min_price"])


DESCRIBE_NUMERIC_QUOTES_SQL = """
SELECT 'min_price' AS column_name, CAST(count(min_price) AS BIGINT) AS n, avg(min_price) AS mean,
       stddev_samp(min_price) AS std, min(min_price) AS min, quantile_cont(min_price, 0.25) AS p25,
       quantile_cont(min_price, 0.5) AS p50, quantile_cont(min_price, 0.75) AS p75, max(min_price) AS max
FROM (SELECT DISTINCT * FROM fare_quotes)
"""


def describe_categorical_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Non-NULL count, distinct count, most frequent value and its frequency of each text column."""
    return profile.describe_categorical(distinct_quotes(fare_quotes(spark, folder), TEXT_COLUMNS), TEXT_COLUMNS)


DESCRIBE_CATEGORICAL_QUOTES_SQL = " UNION ALL ".join(
    f"""(WITH c AS (SELECT {c} AS v, count(*) AS n FROM (SELECT DISTINCT * FROM fare_quotes)
               WHERE {c} IS NOT NULL GROUP BY 1)
 SELECT '{c}' AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n, CAST(count(*) AS BIGINT) AS n_distinct,
        arg_min(v, (-n, v)) AS top, CAST(max(n) AS BIGINT) AS freq FROM c)"""
    for c in TEXT_COLUMNS
)


def null_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the stored table (NaN counts as missing)."""
    return profile.null_report(fare_quotes(spark, folder, nan_as_null=False))


NULL_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c == 'min_price' else ''}) AS BIGINT) AS n_null, "
    f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c == 'min_price' else ''}) > 0 AS has_null FROM fare_quotes"
    for c in QUOTE_COLUMNS
)


def missingness_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the stored table per combination of missing columns."""
    return profile.missingness_patterns(fare_quotes(spark, folder, nan_as_null=False))


MISSINGNESS_PATTERNS_SQL = (
    "SELECT concat_ws(',', "
    + ", ".join(
        f"CASE WHEN {c} IS NULL{' OR isnan(' + c + ')' if c == 'min_price' else ''} THEN '{c}' END" for c in QUOTE_COLUMNS
    )
    + ") AS null_columns, CAST(count(*) AS BIGINT) AS n_rows FROM fare_quotes GROUP BY 1"
)


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the stored table repeats whole rows and how many surplus copies it holds."""
    return profile.duplicate_report(fare_quotes(spark, folder, nan_as_null=False), QUOTE_COLUMNS)


DUPLICATE_REPORT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM fare_quotes)) AS BIGINT) AS n_distinct,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fare_quotes)) AS BIGINT) AS surplus_copies,
       count(*) > (SELECT count(*) FROM (SELECT DISTINCT * FROM fare_quotes)) AS has_duplicates
FROM fare_quotes
"""


def distinct_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct destination airport codes with their number of distinct quotes."""
    return profile.group_size(distinct_quotes(fare_quotes(spark, folder), ["iata"]), "iata")


DISTINCT_AIRPORTS_SQL = """
SELECT iata, CAST(count(*) AS BIGINT) AS n_quotes FROM (SELECT DISTINCT * FROM fare_quotes)
WHERE iata IS NOT NULL GROUP BY iata
"""


def carrier_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct departing carriers, with NULL counted as one value and without it."""
    out = profile.distinct_count(fare_quotes(spark, folder).select("carrier_out"), "carrier_out")
    return out.select(F.col("n_with_null").alias("n_carriers"), F.col("n_non_null").alias("n_carriers_non_null"))


CARRIER_COUNT_SQL = """
SELECT CAST((SELECT count(*) FROM (SELECT DISTINCT carrier_out FROM fare_quotes)) AS BIGINT) AS n_carriers,
       CAST(count(DISTINCT carrier_out) AS BIGINT) AS n_carriers_non_null
FROM fare_quotes
"""


def filter_funnel(spark: SparkSession, folder: str, threshold: int = 50) -> DataFrame:
    """Table shape before and after the frequent-country and frequent-carrier filters."""
    by = ["country", "carrier_out"]
    pairs = reuse(distinct_quotes(fare_quotes(spark, folder), by).groupBy(*by).agg(F.count(F.lit(1)).alias("copies")))
    countries = keep_frequent(pairs, "country", threshold, "copies")
    carriers = keep_frequent(countries, "carrier_out", threshold, "copies")
    stages = [("all", pairs), ("frequent_countries", countries), ("frequent_carriers", carriers)]
    return profile.filter_funnel(stages, len(QUOTE_COLUMNS), "copies")


FILTER_FUNNEL_SQL = """
WITH d AS (SELECT DISTINCT * FROM fare_quotes),
c AS (SELECT * FROM d WHERE country IN (SELECT country FROM d WHERE country IS NOT NULL
                                        GROUP BY country HAVING count(*) > 50)),
k AS (SELECT * FROM c WHERE carrier_out IN (SELECT carrier_out FROM c WHERE carrier_out IS NOT NULL
                                            GROUP BY carrier_out HAVING count(*) > 50))
SELECT CAST(1 AS INTEGER) AS step, 'all' AS stage, CAST((SELECT count(*) FROM d) AS BIGINT) AS n_rows, CAST(12 AS INTEGER) AS n_columns
UNION ALL SELECT 2, 'frequent_countries', (SELECT count(*) FROM c), 12
UNION ALL SELECT 3, 'frequent_carriers', (SELECT count(*) FROM k), 12
"""


def quote_rule_breaks(quotes: DataFrame) -> DataFrame:
    """One row per quote and broken rule: price, quote after departure, stay length, destination."""
    rules = [
        ("bad_price", F.col("min_price").isNull() | (F.col("min_price") <= 0)),
        ("quote_after_departure", F.col("quote_date") > F.col("outbound_date")),
        ("bad_stay", ~(F.col("inbound_date") > F.col("outbound_date"))),
        ("no_destination", F.col("iata").isNull()),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull()
    )
    return quotes.select("request_id", "quote_id", F.explode(reasons).alias("reason"))


def validate_fare_quotes(spark: SparkSession, folder: str, write: bool = True) -> DataFrame:
    """Quarantine rows that break the analysis rules, one row per row and reason.

    With ``write`` the quarantine (with reasons) and the clean table (distinct
    rows breaking no rule) are both written; the quarantine is returned.
    """
    quotes = distinct_quotes(fare_quotes(spark, folder))
    breaks = quote_rule_breaks(quotes)
    if not write:
        return breaks
    quarantine = land(breaks, "fare_quotes_quarantine")
    clean = quotes.join(quarantine.select("request_id", "quote_id").distinct(), ["request_id", "quote_id"], "left_anti")
    land(clean, "fare_quotes_clean")
    return quarantine


VALIDATE_FARE_QUOTES_SQL = """
WITH d AS (SELECT DISTINCT * FROM fare_quotes)
SELECT request_id, quote_id, 'bad_price' AS reason FROM d WHERE min_price IS NULL OR min_price <= 0
UNION ALL SELECT request_id, quote_id, 'quote_after_departure' FROM d WHERE quote_date > outbound_date
UNION ALL SELECT request_id, quote_id, 'bad_stay' FROM d WHERE NOT (inbound_date > outbound_date)
UNION ALL SELECT request_id, quote_id, 'no_destination' FROM d WHERE iata IS NULL
"""


def dedupe_fare_quotes(spark: SparkSession, folder: str, write: bool = True) -> DataFrame:
    """One row per distinct whole row with its number of copies; written as a new table."""
    quotes = fare_quotes(spark, folder, nan_as_null=False)
    out = quotes.groupBy(*QUOTE_COLUMNS).agg(F.count(F.lit(1)).cast("bigint").alias("n_copies"))
    return land(out, "fare_quotes_deduplicated") if write else out


DEDUPE_FARE_QUOTES_SQL = """
SELECT *, CAST(count(*) AS BIGINT) AS n_copies FROM fare_quotes GROUP BY ALL
"""


def export_quotes_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Hand the stored table over as a UTF-8 CSV folder with a header, and read it back."""
    path = new_path(spark, "fare_quotes_csv")
    write_csv(fare_quotes(spark, folder, nan_as_null=False), path)
    return read_csv(spark, path, FARE_QUOTES_SCHEMA)


EXPORT_QUOTES_CSV_SQL = "SELECT * FROM fare_quotes"

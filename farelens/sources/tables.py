"""Readers for the fare tables, each with a declared schema.

Every reader selects and casts the declared columns, so a later change in the
stored files shows up as an error here instead of as silently different data.
Parquet scans keep column pruning and filter push-down: only the columns a
query uses are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.functions.numbers import nan_to_null

FARE_QUOTES_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("quote_id", T.LongType()),
        T.StructField("min_price", T.DoubleType()),
        T.StructField("direct", T.BooleanType()),
        T.StructField("outbound_date", T.DateType()),
        T.StructField("inbound_date", T.DateType()),
        T.StructField("quote_date", T.DateType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("iata", T.StringType()),
        T.StructField("carrier_out", T.StringType()),
        T.StructField("carrier_in", T.StringType()),
    ]
)
QUOTE_COLUMNS = [f.name for f in FARE_QUOTES_SCHEMA.fields]
QUOTE_KEY = ["request_id", "quote_id"]

QUOTE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("origin", T.StringType()),
        T.StructField("outbound_date", T.DateType()),
        T.StructField("inbound_date", T.DateType()),
        T.StructField("currency", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("planned_at", T.TimestampNTZType()),
    ]
)

QUOTE_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

DISTANCE_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("iata", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("html", T.StringType()),
    ]
)

SCHEMAS = {
    "fare_quotes": FARE_QUOTES_SCHEMA,
    "quote_requests": QUOTE_REQUESTS_SCHEMA,
    "quote_responses": QUOTE_RESPONSES_SCHEMA,
    "distance_pages": DISTANCE_PAGES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, nan_as_null: bool = True) -> DataFrame:
    """Select the schema's columns in order and cast them to its types.

    With ``nan_as_null`` a floating NaN becomes NULL, so that NaN means missing
    everywhere downstream (in Spark NaN is not NULL and compares above every
    number).  Readers that must hand the table over unchanged pass False.
    """
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if nan_as_null and isinstance(field.dataType, T.DoubleType):
            c = nan_to_null(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str, nan_as_null: bool = True) -> DataFrame:
    """Read one of the fare tables from ``folder`` with its declared schema."""
    return conform(spark.read.parquet(table_path(folder, name)), SCHEMAS[name], nan_as_null)


def fare_quotes(spark: SparkSession, folder: str, nan_as_null: bool = True) -> DataFrame:
    """The archived tidy quote table, repeated rows included."""
    return read_table(spark, folder, "fare_quotes", nan_as_null)


def quote_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The request plan: one row per planned request."""
    return read_table(spark, folder, "quote_requests")


def quote_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The landing log of raw fare-service answers."""
    return read_table(spark, folder, "quote_responses")


def distance_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The landing log of raw airport distance pages."""
    return read_table(spark, folder, "distance_pages")


def distinct_quotes(quotes: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Each distinct quote once, keeping the key and ``cols``.

    Rows that share ``(request_id, quote_id)`` are whole copies of each other,
    so projecting first and then removing repeats on key plus the kept columns
    gives one row per quote.  Projecting first lets the shuffle carry only the
    columns a query needs, and the de-duplication runs as a hash aggregate
    with a map-side partial step.
    """
    keep = QUOTE_KEY + [c for c in (cols if cols is not None else QUOTE_COLUMNS) if c not in QUOTE_KEY]
    return quotes.select(*keep).distinct()

"""File sinks and sources: CSV hand-over, JSON-lines lookups and Parquet landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV dialect of the hand-over: RFC 4180 quoting with doubled quotes, values
# kept exactly (no trimming), NULL as an empty field and the empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a UTF-8 CSV folder with a header and no index column."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` with a declared schema.

    ``multiLine`` lets quoted values hold line breaks; the mode fails on a
    malformed record rather than turning it into NULLs.  An unquoted empty
    field is NULL and a quoted one the empty string: the NULL marker is moved
    off the empty string, which Spark would otherwise also read as NULL.
    """
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("nullValue", "\u0000")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


LOOKUP_SCHEMA = T.StructType([T.StructField("iata", T.StringType()), T.StructField("distance_km", T.DoubleType())])


def write_lookup(df: DataFrame, path: str, fmt: str = "json") -> None:
    """Save a key-value lookup as JSON lines (NULL values written explicitly) or Parquet."""
    if fmt == "json":
        df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    elif fmt == "parquet":
        df.write.mode("errorifexists").parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def read_lookup(spark: SparkSession, path: str, schema: T.StructType = LOOKUP_SCHEMA, fmt: str = "json") -> DataFrame:
    """Load a lookup saved by ``write_lookup`` with a declared schema."""
    if fmt == "json":
        return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    raise ValueError(f"unknown format {fmt!r}")

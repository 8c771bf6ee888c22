"""Landed fare-service answers: JSON decoding, usability and the current landing.

A landing is one row of the landing log ``(request_id, attempt, fetched_at,
status, body)``.  Rows equal in ``(request_id, attempt)`` are copies of one
landing, so landings are identified by that pair.  Bodies are large: every
job here decides what it needs from the metadata and the parsed document on
the map side, and shuffles only compact columns, never raw bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEG_SCHEMA = T.StructType(
    [
        T.StructField("CarrierIds", T.ArrayType(T.LongType())),
        T.StructField("OriginId", T.LongType()),
        T.StructField("DestinationId", T.LongType()),
        T.StructField("DepartureDate", T.StringType()),
    ]
)
QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("QuoteId", T.LongType()),
        T.StructField("MinPrice", T.DoubleType()),
        T.StructField("Direct", T.BooleanType()),
        T.StructField("QuoteDateTime", T.StringType()),
        T.StructField("OutboundLeg", LEG_SCHEMA),
        T.StructField("InboundLeg", LEG_SCHEMA),
    ]
)
PLACE_SCHEMA = T.StructType(
    [
        T.StructField("PlaceId", T.LongType()),
        T.StructField("IataCode", T.StringType()),
        T.StructField("Name", T.StringType()),
        T.StructField("Type", T.StringType()),
        T.StructField("CityName", T.StringType()),
        T.StructField("CountryName", T.StringType()),
    ]
)
CARRIER_SCHEMA = T.StructType([T.StructField("CarrierId", T.LongType()), T.StructField("Name", T.StringType())])
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("Quotes", T.ArrayType(QUOTE_SCHEMA)),
        T.StructField("Places", T.ArrayType(PLACE_SCHEMA)),
        T.StructField("Carriers", T.ArrayType(CARRIER_SCHEMA)),
    ]
)

LANDING_KEY = ["request_id", "attempt"]
META_COLUMNS = ["request_id", "attempt", "fetched_at", "status"]


def parse_body(body: Column, schema: T.StructType = RESPONSE_SCHEMA) -> Column:
    """Decode a response body with a declared schema; NULL unless it is a JSON object.

    White space around the object is allowed and any other text is not.
    ``from_json`` stops at the end of the object, so the body is also counted
    as the one element of an array, which text after it would break.
    """
    is_object = body.rlike(r"^\s*\{") & (F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1)
    return F.when(is_object, F.from_json(body, schema, {"allowSingleQuotes": "false"}))


def quote_elements(body: Column, doc: Column) -> Column:
    """The ``Quotes`` array of a decoded body, NULL unless it is an array.

    ``from_json`` gives up on the whole array when one element is no quote.
    Only such a body is read again, element by element; what is no quote
    becomes NULL there.
    """
    elements = F.try_variant_get(F.try_parse_json(body), "$.Quotes", "array<variant>")
    quote = QUOTE_SCHEMA.simpleString()
    return F.coalesce(doc["Quotes"], F.transform(elements, lambda e: F.try_variant_get(e, "$", quote)))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Landing metadata plus the decoded document ``doc``; the raw body is dropped."""
    decoded = responses.select(*META_COLUMNS, "body", parse_body(F.col("body")).alias("doc"))
    quotes = F.when(F.col("doc").isNotNull(), quote_elements(F.col("body"), F.col("doc")))
    return decoded.select(*META_COLUMNS, F.col("doc").withField("Quotes", quotes).alias("doc"))


def is_usable(status: Column, doc: Column) -> Column:
    """A usable landing: HTTP 200 and a JSON object whose ``Quotes`` is an array."""
    return (status == 200) & doc.isNotNull() & doc["Quotes"].isNotNull()


def landing_outcome(status: Column, doc: Column) -> Column:
    """``http_error`` for a non-200 status, else ``malformed``, ``empty`` or ``ok``."""
    quotes = doc["Quotes"]
    return (
        F.when(status != 200, F.lit("http_error"))
        .when(doc.isNull() | quotes.isNull(), F.lit("malformed"))
        .when(F.size(quotes) == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )


def latest_first(fetched_at: str = "fetched_at", attempt: str = "attempt") -> Column:
    """Struct whose maximum picks the latest landing: by fetch time, then highest attempt."""
    return F.struct(F.col(fetched_at).alias("fetched_at"), F.col(attempt).alias("attempt"))

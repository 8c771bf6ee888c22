"""Alerts for landed fares below anything the archive holds for the same trip.

An alert depends on its own landing and the archive alone, so nothing needs to
be remembered between batches.  Each batch appends its alerts; a landing that
arrives again, or a batch that is replayed, appends equal rows, which the
reader removes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens.plans.landing import decode_landings
from farelens.plans.trips import priced_quotes
from farelens.runtime import land, new_path
from farelens.streaming.ingest import _read_log, response_stream, table_glob

TRIP = ["iata", "outbound_date", "inbound_date"]
ALERTS_SCHEMA = (
    "request_id bigint, attempt int, quote_id bigint, iata string, outbound_date date, inbound_date date, "
    "carrier_out string, min_price double, archive_price double, saving double"
)


def start_price_alerts(stream: DataFrame, lowest: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Start the stream of alerts against ``lowest``, the archive's lowest price of each trip."""
    quotes = decode_landings(stream).where("is_quote and min_price > 0").join(lowest, TRIP).where("min_price < archive_price")
    alerts = quotes.withColumn("saving", F.col("archive_price") - F.col("min_price")).select(
        "request_id", "attempt", "quote_id", *TRIP, "carrier_out", "min_price", "archive_price", "saving"
    )
    return alerts.writeStream.foreachBatch(lambda df, _: df.write.mode("append").parquet(out_dir)).option(
        "checkpointLocation", checkpoint
    ).trigger(availableNow=True).start()


def raised_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts so far, each once."""
    return _read_log(spark, out_dir, ALERTS_SCHEMA).distinct()


def stream_price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landing log of ``folder`` against its archived quotes and return the alerts at the end."""
    base = new_path(spark, "stream_price_alerts")
    lowest = land(priced_quotes(spark, folder).groupBy(*TRIP).agg(F.min("min_price").alias("archive_price")), "lowest_prices")
    start_price_alerts(
        response_stream(spark, table_glob(folder, "quote_responses")), lowest, f"{base}/alerts", f"{base}/checkpoint"
    ).awaitTermination()
    return raised_alerts(spark, f"{base}/alerts")

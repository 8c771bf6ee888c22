"""Running quote counts and mean prices per departing carrier over a stream of landings.

For every request the stream remembers its current landing: when it was
fetched, and its quotes and prices by carrier.  A newer landing takes the place
of that, and the difference is added to the totals by carrier.  So a batch costs
what its own landings cost, however many came before.  The totals are a small
versioned table: batch ``n`` turns version ``n`` into ``n + 1``, so a replayed
batch writes an equal copy, and a restart ends in the same result.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from farelens.plans.landing import INGEST_TIDY_QUOTES_SQL, decode_landings, has_answer
from farelens.runtime import new_path, read_current, read_version, write_version
from farelens.streaming.ingest import response_stream, table_glob

TOTALS = ["n_quotes", "n_prices", "sum_price"]
STATS_SCHEMA = "carrier_out string, n_quotes bigint, n_prices bigint, sum_price double"


def missing(value: object) -> bool:
    """Whether ``value`` is None or NaN."""
    return value is None or value != value


def replace_landing(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The change in each carrier's totals when a request's newest landing replaces the one remembered.

    The state holds the landing's place in time and, as JSON, its totals by carrier.
    """
    before, held = state.get if state.exists else ("", "{}")
    newest, quotes = before, {}
    # Requests are many and small, so plain loops take a fraction of the time of data frame operations.
    for part in parts:
        for landing, quote, carrier, price in zip(*(part[c].tolist() for c in ("landing", "quote_id", "carrier_out", "min_price"))):
            if landing > newest:
                newest, quotes = landing, {}
            if landing == newest != before and not missing(carrier):
                quotes.setdefault(None if missing(quote) else quote, (carrier, price))
    if newest == before:
        return
    prices: dict[str, list[float | None]] = {}
    for carrier, price in quotes.values():
        prices.setdefault(carrier, []).append(price)
    now = {}
    for carrier, own in prices.items():
        known = [p for p in own if not missing(p)]
        now[carrier] = [len(own), len(known), float(sum(known))]
    state.update((newest, json.dumps(now)))
    old, none = json.loads(held), [0, 0, 0.0]
    changes = [(c, *(a - b for a, b in zip(now.get(c, none), old.get(c, none)))) for c in {**old, **now}]
    yield pd.DataFrame(changes, columns=["carrier_out", *TOTALS])


def total_changes(stream: DataFrame) -> DataFrame:
    """Changes in the totals by carrier as landings stream in."""
    landing = F.concat_ws(" ", F.coalesce(F.date_format("fetched_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("-")), F.lpad(F.col("attempt").cast("string"), 10, "0"))
    quotes = decode_landings(stream).where(has_answer()).select("request_id", landing.alias("landing"), "quote_id", "carrier_out", "min_price")
    return quotes.groupBy("request_id").applyInPandasWithState(
        replace_landing, STATS_SCHEMA, "landing string, carriers string", "update", GroupStateTimeout.NoTimeout
    )


def add_changes(changes: DataFrame, batch_id: int, stats_dir: str) -> None:
    """The next version of the totals: the one before this batch with its ``changes``."""
    spark = changes.sparkSession
    base = read_version(spark, stats_dir, batch_id) if batch_id else None
    both = changes if base is None else base.unionByName(changes)
    totals = both.groupBy("carrier_out").agg(*[F.sum(c).alias(c) for c in TOTALS])
    write_version(totals.where("n_quotes > 0"), stats_dir, version=batch_id + 1)


def start_carrier_stats(stream: DataFrame, stats_dir: str, checkpoint: str) -> StreamingQuery:
    """Start the stream that keeps the carrier statistics up to date; it stops once every present file is read."""
    writer = total_changes(stream).writeStream.outputMode("update")
    writer = writer.foreachBatch(lambda df, batch_id: add_changes(df, batch_id, stats_dir))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def carrier_stats(spark: SparkSession, stats_dir: str) -> DataFrame:
    """Current statistics: quote count and mean price per departing carrier."""
    current = read_current(spark, stats_dir)
    if current is None:
        current = spark.createDataFrame([], STATS_SCHEMA)
    return current.select(
        "carrier_out", "n_quotes", F.when(F.col("n_prices") > 0, F.col("sum_price") / F.col("n_prices")).alias("mean_price")
    )


def stream_carrier_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landing log of ``folder`` and return the running per-carrier statistics at the end."""
    base = new_path(spark, "stream_carrier_stats")
    query = start_carrier_stats(response_stream(spark, table_glob(folder, "quote_responses")), f"{base}/stats", f"{base}/checkpoint")
    query.awaitTermination()
    return carrier_stats(spark, f"{base}/stats")


STREAM_CARRIER_PRICE_STATS_SQL = f"""
SELECT carrier_out, CAST(count(*) AS BIGINT) AS n_quotes, avg(min_price) AS mean_price
FROM ({INGEST_TIDY_QUOTES_SQL}) WHERE carrier_out IS NOT NULL GROUP BY carrier_out
"""

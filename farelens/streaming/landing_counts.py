"""Landings per hour of fetch time and status, counted as the landing log streams in.

A landing may arrive months after later ones, so no bound on lateness decides
what counts.  Each micro-batch appends the keys of its landings to a log, by
day of fetch time, and counts again the days that it touched, from that log.
Copies therefore count once, however far apart they arrive, and a batch reads
its own days only, whatever else was landed before.  A replayed batch appends
equal keys and comes to equal counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens.runtime import new_path
from farelens.streaming.ingest import _read_log, response_stream, table_glob

LANDING = ["request_id", "attempt", "fetched_at", "status"]
COUNTS_SCHEMA = "window_start timestamp_ntz, status int, n_landings bigint, batch bigint"


def count_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Log the landings of one micro-batch and write the new counts of the days that it touched."""
    spark, log = batch.sparkSession, f"{out_dir}/landings"
    landings = batch.select(*LANDING, F.to_date("fetched_at").alias("day")).distinct().persist()
    days = [r["day"] for r in landings.select("day").distinct().collect()]
    if days:
        landings.write.mode("append").partitionBy("day").parquet(log)
        kind = "request_id bigint, attempt int, fetched_at timestamp_ntz, status int, day date"
        touched = spark.read.schema(kind).parquet(log).where(F.col("day").isin([d for d in days if d]) | (F.lit(None in days) & F.col("day").isNull()))
        hour = F.date_trunc("hour", "fetched_at").cast("timestamp_ntz").alias("window_start")
        counts = touched.select(*LANDING).distinct().groupBy(hour, "status").agg(F.count(F.lit(1)).alias("n_landings"))
        counts.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(f"{out_dir}/counts")
    landings.unpersist()


def start_hourly_counts(stream: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Start the counting stream; it stops once every present file is read."""
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: count_batch(df, batch_id, out_dir))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def final_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each hour's count from the latest batch that counted its day."""
    updates = _read_log(spark, f"{out_dir}/counts", COUNTS_SCHEMA)
    return updates.groupBy("window_start", "status").agg(F.max_by("n_landings", "batch").alias("n_landings"))


def stream_hourly_landing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landing log of ``folder`` and return the hourly counts once all rows are read."""
    base = new_path(spark, "stream_hourly_counts")
    query = start_hourly_counts(response_stream(spark, table_glob(folder, "quote_responses")), f"{base}/counts",
                                f"{base}/checkpoint")
    query.awaitTermination()
    return final_counts(spark, f"{base}/counts")


STREAM_HOURLY_LANDING_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start, status, CAST(count(*) AS BIGINT) AS n_landings
FROM (SELECT DISTINCT request_id, attempt, fetched_at, status FROM quote_responses) GROUP BY 1, 2
"""

"""Streaming ingest of landed responses into the tidy quote table.

Each micro-batch decodes its landings once and appends, under a folder named
by the batch id, the tidy rows of its usable landings, the keys of those
landings and the quarantined ones.  Replaying a batch after a failure
appends the same rows again, and every reader removes repeats, so nothing is
lost or counted twice and no file is ever deleted; the stream's checkpoint
records which batches are done.

The current table is a view over that log: per request, the rows of its
usable landing with the latest fetch time, then highest attempt.  A landing
that arrives later but was fetched earlier therefore never replaces a newer
one, and a newer landing replaces all of a request's earlier rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens.plans.landing import FLAG_COLUMNS, TIDY_COLUMNS, decode_landings, has_answer
from farelens.sources.responses import LANDING_KEY, latest_first
from farelens.sources.tables import QUOTE_RESPONSES_SCHEMA, table_path


# Files of one micro-batch, so that a long backlog is worked off in steps.
FILES_PER_TRIGGER = 200


def response_stream(spark: SparkSession, source: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The landing log read as a stream of Parquet files with its declared schema.

    ``source`` is a folder or a glob of files; new files are picked up as
    they appear.
    """
    reader = spark.readStream.schema(QUOTE_RESPONSES_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def table_glob(folder: str, name: str) -> str:
    """A glob matching the one Parquet file or folder of table ``name``, as a stream source."""
    path = table_path(folder, name)
    return path[:-1] + "[" + path[-1] + "]"


def write_batch(batch: DataFrame, batch_id: int, log_dir: str) -> None:
    """Append one micro-batch to the ingest log; a replay appends equal rows, which readers collapse."""
    decoded = decode_landings(batch).persist()
    part = f"batch={batch_id:010d}"
    tidy = decoded.where("is_quote").select(*LANDING_KEY, "fetched_at", *TIDY_COLUMNS[1:]).distinct()
    tidy.write.mode("append").parquet(f"{log_dir}/rows/{part}")
    usable = decoded.where(has_answer()).select(*LANDING_KEY, "fetched_at").distinct()
    usable.write.mode("append").parquet(f"{log_dir}/landings/{part}")
    decoded.where(~has_answer()).select(*FLAG_COLUMNS).distinct().write.mode("append").parquet(f"{log_dir}/quarantine/{part}")
    decoded.unpersist()


def start_ingest(stream: DataFrame, log_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once every present file is read."""
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: write_batch(df, batch_id, log_dir)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


LANDING_SCHEMA = "request_id bigint, attempt int, fetched_at timestamp_ntz, batch int"


def current_winners(landings: DataFrame) -> DataFrame:
    """Per request, the key of its latest usable landing."""
    best = landings.groupBy("request_id").agg(F.max(latest_first()).alias("b"))
    return best.select("request_id", F.col("b.attempt").alias("attempt"))


def current_table(spark: SparkSession, log_dir: str) -> DataFrame:
    """The tidy quote table as of the batches written so far."""
    landings = _read_log(spark, f"{log_dir}/landings", LANDING_SCHEMA)
    rows = _read_log(spark, f"{log_dir}/rows", "request_id bigint, attempt int")
    if "quote_id" not in rows.columns:
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in TIDY_SCHEMA))
    winners = current_winners(landings)
    return rows.join(winners, LANDING_KEY, "left_semi").select(*TIDY_COLUMNS).distinct()


TIDY_SCHEMA = [
    ("request_id", "bigint"), ("quote_id", "bigint"), ("min_price", "double"), ("direct", "boolean"),
    ("outbound_date", "date"), ("inbound_date", "date"), ("quote_date", "date"), ("city", "string"),
    ("country", "string"), ("iata", "string"), ("carrier_out", "string"), ("carrier_in", "string"),
]


def stream_ingest_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landing log of ``folder`` as a stream and return the resulting tidy table."""
    from farelens.runtime import new_path

    base = new_path(spark, "stream_ingest")
    query = start_ingest(response_stream(spark, table_glob(folder, "quote_responses")), f"{base}/log", f"{base}/checkpoint")
    query.awaitTermination()
    return current_table(spark, f"{base}/log")


def _ingest_sql() -> str:
    from farelens.plans.landing import INGEST_TIDY_QUOTES_SQL

    return INGEST_TIDY_QUOTES_SQL


STREAM_INGEST_RESPONSES_SQL = _ingest_sql()

"""Fetching request URLs in Spark tasks and landing the answers once.

The HTTP client is the caller's: a ``transport`` function takes a pandas
frame of ``request_id, url`` and returns one ``status, body`` pair per row.
Requests are spread over partitions and fetched batch by batch with
``mapInPandas``, then landed to Parquet in one write, so later jobs (and task
retries of later jobs) read the landed table instead of fetching again.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.sources.tables import QUOTE_RESPONSES_SCHEMA

Transport = Callable[[pd.DataFrame], pd.DataFrame]


def next_attempts(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """``requests`` with ``attempt``, one more than the highest that each has landed so far."""
    landed = responses.groupBy("request_id").agg(F.max("attempt").alias("_landed"))
    return requests.join(landed, "request_id", "left").withColumn(
        "attempt", (F.coalesce("_landed", F.lit(0)) + 1).cast("int")
    ).drop("_landed")


def fetch_responses(requests: DataFrame, transport: Transport, partitions: int | None = None) -> DataFrame:
    """Landing rows ``request_id, attempt, fetched_at, status, body, url`` for each request URL.

    ``requests`` holds ``request_id``, ``url`` and ``attempt`` (see ``next_attempts``).

    ``partitions`` sets how many tasks fetch concurrently (the default keeps
    the input's partitioning).  The result is lazy and must be landed before
    reuse, or every action would fetch again.
    """
    rows = requests.select("request_id", "url", "attempt")
    if partitions:
        rows = rows.repartition(partitions, "request_id")

    def fetch(batches):
        for pdf in batches:
            answers = transport(pdf[["request_id", "url"]].reset_index(drop=True))
            yield pd.DataFrame(
                {
                    "request_id": pdf["request_id"].to_numpy(),
                    "attempt": pdf["attempt"].to_numpy(),
                    "fetched_at": pd.Timestamp.now(tz="UTC").tz_localize(None),
                    "status": answers["status"].astype("int32").to_numpy(),
                    "body": answers["body"].to_numpy(),
                    "url": pdf["url"].to_numpy(),
                }
            )

    schema = "request_id bigint, attempt int, fetched_at timestamp_ntz, status int, body string, url string"
    out = rows.mapInPandas(fetch, schema)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in QUOTE_RESPONSES_SCHEMA.fields], "url")


def land_responses(requests: DataFrame, transport: Transport, path: str, partitions: int | None = None) -> DataFrame:
    """Fetch every request once and land the answers at ``path``; returns the landed table."""
    fetch_responses(requests, transport, partitions).write.mode("errorifexists").parquet(path)
    return requests.sparkSession.read.parquet(path)

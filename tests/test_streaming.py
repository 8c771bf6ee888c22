"""Streaming jobs: split the landing log into files, stop part-way, restart, compare with batch."""

from __future__ import annotations

import os
import tempfile
import timeit

import pandas as pd
from pyspark.sql import functions as F

from farelens.plans.landing import current_tidy_quotes, decode_landings
from farelens.plans.trips import priced_quotes
from farelens.sources.tables import quote_responses
from farelens.streaming.carrier_stats import carrier_stats, replace_landing, start_carrier_stats
from farelens.streaming.ingest import current_table, response_stream, start_ingest
from farelens.streaming.landing_counts import final_counts, start_hourly_counts
from farelens.streaming.price_alerts import TRIP, raised_alerts, start_price_alerts
from tests.oracle import _norm


def _chunks(spark, folder, n=4):
    """Write the landing log as ``n`` files, late-fetched rows first so arrival order differs from fetch order."""
    log = quote_responses(spark, folder).withColumn("part", F.abs(F.hash("request_id", "attempt")) % n)
    src = tempfile.mkdtemp(prefix="run-")
    paths = []
    for i in range(n):
        path = os.path.join(src, f"chunk-{i}")
        log.where(F.col("part") == i).drop("part").write.parquet(path)
        paths.append(path)
    return paths


def _bag(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def _run_in_two_phases(spark, paths, start):
    """Feed the first half of the files, stop, then add the rest and restart on the same checkpoint."""
    source = tempfile.mkdtemp(prefix="run-")
    for p in paths[: len(paths) // 2]:
        os.symlink(p, os.path.join(source, os.path.basename(p)))
    start(response_stream(spark, source + "/*", max_files_per_trigger=1)).awaitTermination()
    for i, p in enumerate(paths[len(paths) // 2:]):
        os.symlink(p, os.path.join(source, f"later-{i}"))
    start(response_stream(spark, source + "/*", max_files_per_trigger=1)).awaitTermination()


def test_stream_ingest_restarts(spark, odd):
    paths = _chunks(spark, odd)
    base = tempfile.mkdtemp(prefix="run-")
    _run_in_two_phases(spark, paths, lambda s: start_ingest(s, base + "/log", base + "/ckpt"))
    expected = current_tidy_quotes(quote_responses(spark, odd))
    assert _bag(current_table(spark, base + "/log").collect()) == _bag(expected.collect())


def test_stream_carrier_stats_restarts(spark, odd):
    paths = _chunks(spark, odd)
    base = tempfile.mkdtemp(prefix="run-")
    _run_in_two_phases(spark, paths, lambda s: start_carrier_stats(s, base + "/stats", base + "/ckpt"))
    tidy = current_tidy_quotes(quote_responses(spark, odd)).where(F.col("carrier_out").isNotNull())
    expected = tidy.groupBy("carrier_out").agg(F.count(F.lit(1)).alias("n"), F.avg("min_price").alias("m")).collect()
    got = {r["carrier_out"]: (r["n_quotes"], r["mean_price"]) for r in carrier_stats(spark, base + "/stats").collect()}
    assert len(got) == len(expected)
    for r in expected:
        n, m = got[r["carrier_out"]]
        assert n == r["n"] and (m is None and r["m"] is None or abs(m - r["m"]) < 1e-6 * max(1.0, abs(r["m"])))


def test_stream_hourly_counts_restart(spark, odd):
    paths = _chunks(spark, odd)
    base = tempfile.mkdtemp(prefix="run-")
    _run_in_two_phases(spark, paths, lambda s: start_hourly_counts(s, base + "/counts", base + "/ckpt"))
    log = quote_responses(spark, odd).select("request_id", "attempt", "fetched_at", "status").distinct()
    expected = log.groupBy(F.date_trunc("hour", "fetched_at").alias("window_start"), "status").agg(
        F.count(F.lit(1)).alias("n_landings"))
    assert _bag(final_counts(spark, base + "/counts").collect()) == _bag(expected.collect())


def test_price_alerts_restart(spark, sf0001):
    paths = _chunks(spark, sf0001)
    base = tempfile.mkdtemp(prefix="run-")
    lowest = priced_quotes(spark, sf0001).groupBy(*TRIP).agg(F.min("min_price").alias("archive_price"))
    _run_in_two_phases(spark, [*paths, paths[0]], lambda s: start_price_alerts(s, lowest, base + "/alerts", base + "/ckpt"))
    got = {(r["request_id"], r["attempt"], r["quote_id"]): r for r in raised_alerts(spark, base + "/alerts").collect()}
    known = {tuple(r[c] for c in TRIP): r["archive_price"] for r in lowest.collect()}
    landed = decode_landings(quote_responses(spark, sf0001)).where("is_quote").distinct().collect()
    below = {(r["request_id"], r["attempt"], r["quote_id"]): known[trip] - r["min_price"] for r in landed
             if (trip := tuple(r[c] for c in TRIP)) in known and r["min_price"] and 0 < r["min_price"] < known[trip]}
    assert below and {k: r["saving"] for k, r in got.items()} == below
    assert raised_alerts(spark, base + "/alerts").count() == len(below)


class HeldState:
    """The remembered landing of one request, as the stream keeps it."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_a_landing_replaces_the_one_before_it_in_little_time():
    """Made-up landings: the newer one counts, each quote once; that takes less time than two groupings of its rows."""
    columns = ["landing", "quote_id", "carrier_out", "min_price"]
    rows = [("a", 1, "X", 5.0), ("b", 1, "X", 7.0), ("b", 1, "X", 7.0), ("b", 2, "Y", None), ("b", 3, None, 9.0)]
    state = HeldState()
    [first] = replace_landing((1,), iter([pd.DataFrame(rows[:1], columns=columns)]), state)
    assert first.values.tolist() == [["X", 1, 1, 5.0]]
    [second] = replace_landing((1,), iter([pd.DataFrame(rows, columns=columns)]), state)
    assert sorted(second.values.tolist()) == [["X", 0, 0, 2.0], ["Y", 1, 0, 0.0]]
    assert list(replace_landing((1,), iter([pd.DataFrame(rows, columns=columns)]), state)) == []
    many = pd.DataFrame([("a", i, "XYZ"[i % 3], 1.0) for i in range(100)], columns=columns)
    group = lambda: many.groupby("carrier_out")["min_price"].agg(["size", "count", "sum"])
    replace = lambda: list(replace_landing((1,), iter([many]), HeldState()))
    assert min(timeit.repeat(replace, number=20, repeat=7)) < 2 * min(timeit.repeat(group, number=20, repeat=7))

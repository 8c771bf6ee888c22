"""Edge cases of the column functions and operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
import math
import unicodedata

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelens.functions.dates import parse_day
from farelens.functions.text import ascii_fold, carrier_id, extract_km, first_tag_text
from farelens.operators import profile
from farelens.operators.joins import keep_frequent
from farelens.operators.relational import filter_range, melt, top_k
from farelens.sources.pages import parse_pages
from farelens.sources.requests import date_series, request_grid


def py_fold(s):
    return None if s is None else unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode()


def test_fold_literal_cases(spark):
    vals = ["Malé", "Łódź", "Tromsø", "ß", "ﬁ", "Malé", None, ""]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(ascii_fold(F.col("s"))).collect()]
    assert got == ["Male", "odz", "Troms", "", "fi", "Male", None, ""]


# Characters assigned in Python's Unicode database: their decompositions are
# stable across Unicode versions, so ICU and Python must agree on them.
ASSIGNED = st.characters(blacklist_categories=("Cn", "Cs"))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=ASSIGNED, min_size=0, max_size=12), min_size=1, max_size=20))
def test_fold_agrees_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(ascii_fold(F.col("s"))).collect()]
    assert got == [py_fold(t) for t in texts]


def test_parse_day(spark):
    df = spark.createDataFrame([("2020-01-25T23:59:59",), ("junk",), (None,)], "s string")
    assert [r[0] for r in df.select(parse_day(F.col("s"))).collect()] == [dt.date(2020, 1, 25), None, None]


def test_carrier_id_modes(spark):
    df = spark.createDataFrame([([10],), ([12, 34],), ([],)], "ids array<bigint>")
    assert [r[0] for r in df.select(carrier_id(F.col("ids"))).collect()] == [10, 12, None]
    assert [r[0] for r in df.select(carrier_id(F.col("ids"), "concat")).collect()] == [10, 1234, None]


def test_request_grid_shape(spark):
    grid = request_grid(date_series(spark, dt.date(2020, 6, 20), dt.date(2020, 8, 20)), "https://fares.test", "QBV")
    assert grid.count() == 868
    assert grid.agg(F.max("inbound_date")).first()[0] == dt.date(2020, 9, 9)
    assert grid.where("url like '%/QBV/anywhere/2020-06-20/2020-06-27'").count() == 1


# Made-up pages for the test, including decoys inside a comment and a script.
PAGES = [
    (1, "AAA", 200, "<h1>x</h1><h2>Distance: <b>4228.6 miles</b> / 6805.2 km</h2><h2>Flight: 1 h</h2>", 6805.2, "ok"),
    (2, "BBB", 404, "<h1>Not found</h1>", None, "not_found"),
    (3, "CCC", 500, None, None, "http_error"),
    (4, "DDD", 200, "<h1>No heading here</h1>", None, "parse_error"),
    (5, "EEE", 200, "<h2>Distance: 1 mile / 1,234.5 km</h2>", None, "parse_error"),
    (6, "FFF", 200, "<!-- <h2>x / 5 km</h2> --><script>var a='<h2>x / 9 km</h2>';</script><h2>D: 1 mi / 77.5 km</h2>", 77.5, "ok"),
    (7, "GGG", 200, "<h2>Distance:&nbsp;<b>931.4&nbsp;miles</b> / 1499.0&nbsp;km</h2>", 1499.0, "ok"),
]


def test_distance_pages(spark):
    rows = [(p, i, f"https://d.test/{i.lower()}/", s, dt.datetime(2026, 1, 1), h) for p, i, s, h, _, _ in PAGES]
    df = spark.createDataFrame(rows, "page_id bigint, iata string, url string, status int, fetched_at timestamp_ntz, html string")
    got = {r["page_id"]: (r["distance_km"], r["outcome"]) for r in parse_pages(df).collect()}
    assert got == {p: (d, o) for p, _, _, _, d, o in PAGES}


def test_first_tag_text_and_km(spark):
    df = spark.createDataFrame([("<h2 class='a'>A <i>/ 12 km</i></h2>",)], "h string")
    row = df.select(first_tag_text(F.col("h")).alias("t")).select("t", extract_km(F.col("t"))).first()
    assert row[0] == "A / 12 km" and row[1] == 12.0


def test_describe_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    r = profile.describe_numeric(df, ["v"]).first()
    assert (r["p25"], r["p50"], r["p75"]) == (1.75, 2.5, 4.75)
    assert math.isclose(r["std"], float(np.std([1, 2, 3, 10], ddof=1)))


def test_distinct_count_null_is_a_value(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "c string")
    r = profile.distinct_count(df, "c").first()
    assert (r["n_with_null"], r["n_non_null"]) == (2, 1)


def test_duplicate_report(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (1, "x"), (2, None)], "a int, b string")
    r = profile.duplicate_report(df).first()
    assert (r["has_duplicates"], r["surplus_copies"], r["n_distinct"]) == (True, 2, 2)


def test_histogram_last_bin_holds_max(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "x double")
    rows = profile.histogram(df, "x", 2).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [1, 2]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = profile.histogram(const, "x", 4).orderBy("bin").collect()
    assert rows[0]["lower"] == 2.5 and rows[-1]["upper"] == 3.5 and sum(r["n"] for r in rows) == 2


def test_keep_frequent_strict_and_null(spark):
    rows = [("a",)] * 50 + [("b",)] * 51 + [(None,)] * 60
    df = spark.createDataFrame(rows, "k string")
    out = keep_frequent(df, "k", 50)
    assert out.groupBy("k").count().collect() == [("b", 51)]


def test_strict_bands(spark):
    df = spark.createDataFrame([(15000.0,), (14999.0,), (15001.0,)], "d double")
    assert filter_range(df, "d", 10000, 15000).count() == 1
    assert filter_range(df, "d", 15000).count() == 1


def test_box_stats_against_numpy(spark):
    rng = np.random.default_rng(7)
    vals = list(rng.lognormal(4, 1, 200).round(2)) + [5000.0, 0.0]
    df = spark.createDataFrame([("c", float(v)) for v in vals] + [("d", 1.0)], "k string, v double")
    r = {x["k"]: x for x in profile.box_stats(df, "k", "v").collect()}["c"]
    a = np.array(vals)
    q1, med, q3 = np.quantile(a, [0.25, 0.5, 0.75])
    iqr = q3 - q1
    lo = min(a[a >= q1 - 1.5 * iqr].min(), q1)
    hi = max(a[a <= q3 + 1.5 * iqr].max(), q3)
    assert math.isclose(r["q1"], q1) and math.isclose(r["median"], med) and math.isclose(r["q3"], q3)
    assert math.isclose(r["whisker_low"], lo) and math.isclose(r["whisker_high"], hi)
    assert r["n_outliers"] == int(((a < lo) | (a > hi)).sum())
    assert math.isclose(r["notch_low"], med - 1.57 * iqr / math.sqrt(len(a)))


def test_top_k_ties(spark):
    df = spark.createDataFrame([(1, 2, 5.0), (1, 1, 5.0), (2, 1, 9.0), (3, 1, None)], "r int, q int, p double")
    rows = top_k(df, "p", 2, ["r", "q"]).orderBy("rank").collect()
    assert [(x["r"], x["q"], x["rank"]) for x in rows] == [(2, 1, 1), (1, 1, 2)]


def test_melt(spark):
    df = spark.createDataFrame([("a", 1.0, None)], "k string, x double, y double")
    assert sorted(melt(df, ["k"], ["x", "y"]).collect(), key=lambda r: r[1]) == [("a", "x", 1.0), ("a", "y", None)]


def test_lookup_map_rejects_repeated_keys(spark):
    df = spark.createDataFrame([("A", 1.0), ("A", 2.0)], "iata string, distance_km double")
    with pytest.raises(Exception):
        profile.lookup_map(df, "iata", "distance_km").collect()


def test_skip_empty_and_flatten(spark):
    from farelens.operators.relational import flatten_records, skip_empty

    df = spark.createDataFrame(
        [(1, [(10, (1, "a"))]), (2, []), (3, None)], "id int, q array<struct<k:int, leg:struct<n:int, s:string>>>"
    )
    kept = skip_empty(df, "q")
    assert [r["id"] for r in kept.collect()] == [1]
    flat = flatten_records(kept, "q", ["id"])
    assert flat.columns == ["id", "k", "leg_n", "leg_s"] and flat.collect()[0] == (1, 10, 1, "a")


def test_enrich_by_key_resolves_each_key_once(spark):
    from farelens.operators.joins import enrich_by_key

    df = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3), (None, 4)], "k string, v int")
    seen = []

    def resolver(keys):
        seen.append(keys.count())
        return keys.withColumn("extra", F.length("k"))

    out = enrich_by_key(df, "k", resolver)
    assert seen == [2]
    assert sorted((r["v"], r["extra"]) for r in out.collect()) == [(1, 1), (2, 1), (3, 1), (4, None)]

"""Ingest of landed responses on small landings written here (all values are made up)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from farelens.plans.landing import current_tidy_quotes, landing_flags, upsert_quotes, upsert_table
from farelens.runtime import new_path
from farelens.sources.responses import landing_outcome, parse_body
from farelens.sources.tables import quote_responses

SCHEMA = "request_id bigint, attempt int, fetched_at timestamp_ntz, status int, body string"


def quote(qid, dest, out_ids, in_ids, price=100.0):
    leg = lambda ids, o, d: {"CarrierIds": ids, "OriginId": o, "DestinationId": d, "DepartureDate": "2020-06-28T00:00:00"}
    return {"QuoteId": qid, "MinPrice": price, "Direct": False, "QuoteDateTime": "2020-01-25T13:05:00",
            "OutboundLeg": leg(out_ids, 1, dest), "InboundLeg": {**leg(in_ids, dest, 1), "DepartureDate": "2020-07-05T00:00:00"}}


def body(quotes, places=(), carriers=()):
    return json.dumps({"Quotes": list(quotes), "Places": list(places), "Carriers": list(carriers)})


PLACE = {"PlaceId": 2, "IataCode": "MLE", "CityName": "Malé", "CountryName": "Maldives"}
T0 = dt.datetime(2026, 3, 1, 10, 0)


def landings(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_tidy_rows_and_lookups(spark):
    b1 = body([quote(1, 2, [10], [20]), quote(2, 99, [], [10, 20])], [PLACE],
              [{"CarrierId": 10, "Name": "Alpha Air"}, {"CarrierId": 20, "Name": "Beta Air"}])
    b2 = body([quote(1, 2, [10], [10])], [PLACE], [{"CarrierId": 10, "Name": "ALPHA AIR"}])
    df = landings(spark, [(1, 1, T0, 200, b1), (2, 1, T0, 200, b2)])
    rows = {(r["request_id"], r["quote_id"]): r for r in current_tidy_quotes(df).collect()}
    first = rows[(1, 1)]
    assert (first["city"], first["country"], first["iata"]) == ("Male", "Maldives", "MLE")
    assert (first["carrier_out"], first["carrier_in"]) == ("Alpha Air", "Beta Air")
    assert first["outbound_date"] == dt.date(2020, 6, 28) and first["quote_date"] == dt.date(2020, 1, 25)
    unknown = rows[(1, 2)]
    assert unknown["city"] is None and unknown["iata"] is None and unknown["carrier_out"] is None
    assert unknown["carrier_in"] == "Alpha Air"
    assert rows[(2, 1)]["carrier_out"] == "ALPHA AIR"


def test_single_quoted_text_is_not_json(spark):
    texts = ["{'Quotes': []}", '{"Quotes": []}', "{\"Quotes\": [], 'Places': []}"]
    df = landings(spark, [(i, 1, T0, 200, t) for i, t in enumerate(texts)])
    assert {r["request_id"]: r["outcome"] for r in landing_flags(df).collect()} == {0: "malformed", 1: "empty", 2: "malformed"}


def test_current_landing_rules(spark):
    old = body([quote(1, 2, [10], [10], 50.0)], [PLACE], [{"CarrierId": 10, "Name": "A"}])
    new = body([quote(1, 2, [10], [10], 70.0), quote(2, 2, [10], [10])], [PLACE], [{"CarrierId": 10, "Name": "A"}])
    later_but_older = body([quote(9, 2, [10], [10])], [PLACE], [{"CarrierId": 10, "Name": "A"}])
    df = landings(spark, [
        (1, 1, T0, 200, old),
        (1, 2, T0 + dt.timedelta(days=1), 200, new),
        (1, 2, T0 + dt.timedelta(days=1), 200, new),
        (1, 3, T0 - dt.timedelta(days=2), 200, later_but_older),
        (1, 4, T0 + dt.timedelta(days=3), 500, None),
        (1, 5, T0 + dt.timedelta(days=4), 200, new[:-10]),
        (2, 1, T0, 200, body([])),
    ])
    rows = current_tidy_quotes(df).collect()
    assert sorted((r["request_id"], r["quote_id"], r["min_price"]) for r in rows) == [(1, 1, 70.0), (1, 2, 100.0)]
    flags = {(r["request_id"], r["attempt"]): (r["outcome"], r["n_quotes"]) for r in landing_flags(df).collect()}
    assert flags[(1, 4)] == ("http_error", None) and flags[(1, 5)] == ("malformed", None)
    assert flags[(2, 1)] == ("empty", 0) and flags[(1, 2)] == ("ok", 2)


def test_upsert_is_idempotent(spark):
    archive = spark.createDataFrame(
        [(1, 1, 10.0, True, dt.date(2020, 6, 1), dt.date(2020, 6, 8), dt.date(2020, 1, 1), "X", "Y", "AAA", "C", "C"),
         (3, 1, 30.0, True, dt.date(2020, 6, 1), dt.date(2020, 6, 8), dt.date(2020, 1, 1), "X", "Y", "AAA", "C", "C"),
         (3, 1, 30.0, True, dt.date(2020, 6, 1), dt.date(2020, 6, 8), dt.date(2020, 1, 1), "X", "Y", "AAA", "C", "C")],
        "request_id bigint, quote_id bigint, min_price double, direct boolean, outbound_date date, inbound_date date, "
        "quote_date date, city string, country string, iata string, carrier_out string, carrier_in string")
    df = landings(spark, [(1, 1, T0, 200, body([quote(5, 2, [10], [10])], [PLACE], [{"CarrierId": 10, "Name": "A"}])),
                          (2, 1, T0, 200, body([]))])
    once = upsert_quotes(archive, df)
    assert sorted((r["request_id"], r["quote_id"], r["source"]) for r in once.collect()) == [(1, 5, "landed"), (3, 1, "archive")]
    table = new_path(spark, "test_upsert")
    first = sorted(upsert_table(table, archive, df).collect())
    second = sorted(upsert_table(table, archive, df).collect())
    assert first == second


def test_only_a_whole_json_object_is_well_formed(spark):
    # Made-up bodies: white space around an object is fine, anything else is not.
    bodies = {
        '{"Quotes": []}': "empty", '\n\t {"Quotes": [{"QuoteId": 1}]} \n': "ok", '{"Quotes": []} trailing': "malformed",
        '{"Quotes": []}{}': "malformed", '{"Quotes": {}}': "malformed", '[{"Quotes": []}]': "malformed", '{"Quotes": []': "malformed", "": "malformed",
    }
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    outcome = landing_outcome(F.lit(200), parse_body(F.col("body")))
    assert {r["body"]: r["outcome"] for r in rows.select("body", outcome.alias("outcome")).collect()} == bodies
    assert [r[0] for r in rows.limit(0).select(parse_body(F.col("body"))).collect()] == []


def test_any_array_of_quotes_counts(spark):
    # Made-up bodies: elements that are no quotes still count, and the real quote beside them is kept.
    rows = [(1, 1, T0, 200, '{"Quotes": [1, 2, 3]}'), (2, 1, T0, 200, json.dumps({"Quotes": [quote(7, 2, [10], [10]), 5]})),
            (3, 1, T0, 200, '{"Quotes": "[1]"}'), (4, 1, T0, 200, '{"Quotes": null}')]
    df = landings(spark, rows)
    flags = {r["request_id"]: (r["outcome"], r["n_quotes"]) for r in landing_flags(df).collect()}
    assert flags == {1: ("ok", 3), 2: ("ok", 2), 3: ("malformed", None), 4: ("malformed", None)}
    assert {(r["request_id"], r["quote_id"]) for r in current_tidy_quotes(df).collect()} == {(1, None), (2, 7), (2, None)}


def test_late_older_landing_never_replaces_newer_rows(spark):
    archive = current_tidy_quotes(landings(spark, [(9, 1, T0, 200, body([quote(1, 2, [10], [10])]))]))
    hour = dt.timedelta(hours=1)
    one = lambda qid, request, attempt, at: (request, attempt, at, 200, body([quote(qid, 2, [10], [10])]))
    table = new_path(spark, "test_upsert_late")
    upsert_table(table, archive, landings(spark, [one(5, 1, 2, T0), (2, 2, T0, 200, body([]))]))
    late = upsert_table(table, archive, landings(spark, [one(4, 1, 1, T0 - hour), one(4, 2, 1, T0 - hour)]))
    assert {(r["request_id"], r["quote_id"], r["source"]) for r in late.collect()} == {(9, 1, "archive"), (1, 5, "landed")}
    newer = upsert_table(table, archive, landings(spark, [one(6, 1, 3, T0 + hour)]))
    assert {(r["request_id"], r["quote_id"]) for r in newer.collect()} == {(9, 1), (1, 6)}


def test_bodies_are_decoded_once(spark, sf0001):
    responses = quote_responses(spark, sf0001)
    plan = current_tidy_quotes(responses)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1

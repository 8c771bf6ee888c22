"""Round trips of the file sinks through fresh folders."""

from __future__ import annotations

import datetime as dt
import tempfile

from farelens.sources.files import LOOKUP_SCHEMA, read_csv, read_lookup, write_csv, write_lookup
from farelens.sources.tables import FARE_QUOTES_SCHEMA


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up rows with text that CSV must quote: commas, quotes, line breaks, spaces, decomposed accents.
    d = dt.date(2026, 6, 1)
    rows = [
        (1, 1, 1.25, True, d, d, d, 'Cité, "Old"', "Land\nNorth", "AAA", "Air ", " Jet"),
        (1, 2, None, None, d, d, None, "", None, None, "Méka", "x"),
        (1, 2, None, None, d, d, None, "", None, None, "Méka", "x"),
        (2, 1, 1e-7, False, d, d, d, "a" * 300, "B", "CCC", None, None),
    ]
    df = spark.createDataFrame(rows, FARE_QUOTES_SCHEMA)
    path = tempfile.mkdtemp(prefix="run-") + "/csv"
    write_csv(df, path)
    back = read_csv(spark, path, FARE_QUOTES_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_lookup_json_round_trip(spark):
    df = spark.createDataFrame([("AAA", 12.5), ("BBB", None)], LOOKUP_SCHEMA)
    path = tempfile.mkdtemp(prefix="run-") + "/lookup"
    write_lookup(df, path, "json")
    assert sorted(read_lookup(spark, path).collect()) == sorted(df.collect())

"""Grouped summaries against plain Python on small rows."""

from statistics import median

from pyspark.sql import functions as F

from farelens.operators.joins import keep_frequent
from farelens.operators.profile import group_median_of_distinct


def test_median_of_distinct_values_is_exact_in_small_and_large_groups(spark):
    # "large" has far more values than a sketch of accuracy 100 keeps; the others have ties, one row, or no value.
    large = [("large", float(i * 7919 % 100_003)) for i in range(60_000)]
    small = [("ties", 2.0)] * 5 + [("ties", 1.0)] * 5 + [("odd", v) for v in (3.0, 1.0, 9.0)] + [("one", 4.5), ("none", None), (None, 1.0)]
    rows = spark.createDataFrame(large + small, "place string, fare double").repartition(7)
    found = {r["place"]: (r["m"], r["n"]) for r in group_median_of_distinct(rows, "place", "fare", "m", "n", accuracy=100).collect()}
    fares = {}
    for place, fare in large + small:
        if place is not None and fare is not None:
            fares.setdefault(place, []).append(fare)
    assert found == {place: (median(own), len(own)) for place, own in fares.items()}


def test_median_of_distinct_values_of_an_empty_table(spark):
    rows = spark.createDataFrame([], "n string, value double")
    assert group_median_of_distinct(rows, "n", "value", "m").collect() == []


def test_frequent_keys_by_the_rows_that_each_row_stands_for(spark):
    rows = spark.createDataFrame([("a", 2), ("a", 2), ("b", 3), (None, 9)], "place string, copies int")
    kept = keep_frequent(rows, "place", 3, "copies").groupBy("place").agg(F.sum("copies").alias("n")).collect()
    assert [tuple(r) for r in kept] == [("a", 4)]

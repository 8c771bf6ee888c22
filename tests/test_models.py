"""Model checks: exact oracles for the linear fits, AdaBoost arithmetic, ensemble invariants."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.types import DoubleType, StructField, StructType
from pyspark.sql import functions as F
from farelens.models.features import category_levels, design_matrix, level_lists


def test_levels_drop_first_and_null_encodes_zero(spark):
    df = spark.createDataFrame([("June", 1.0), ("July", 2.0), ("August", 3.0), (None, 4.0)], "m string, x double")
    levels = category_levels(df, ["m"]).collect()
    dropped = [r["level"] for r in levels if r["dropped"]]
    assert dropped == ["August"]
    design = design_matrix(df.withColumn("min_price_log", F.col("x")), level_lists(category_levels(df, ["m"])), ["x"], ["m"])
    vecs = {r["x"]: list(r["v"]) for r in design.select("x", vector_to_array("features").alias("v")).collect()}
    assert vecs[3.0] == [3.0, 0.0, 0.0] and vecs[4.0] == [4.0, 0.0, 0.0]
    assert vecs[1.0] == [1.0, 0.0, 1.0] and vecs[2.0] == [2.0, 1.0, 0.0]


def predictions(model, design):
    return [r["prediction"] for r in model.transform(design).orderBy("request_id").select("prediction").collect()]


def jobs_of(spark, name, fit):
    """The result of ``fit()`` and the number of Spark jobs that it took."""
    spark.sparkContext.setJobGroup(name, name)
    try:
        return fit(), len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def plain_least_squares(fit, score, levels):
    """Smallest least-squares coefficients for the rows of ``fit``, and predictions for ``score`` (both pandas)."""
    from farelens.models.features import CATEGORICAL, NUMERIC

    def encoded(rows):
        known = [(rows[c] == v).to_numpy(dtype=float)[:, None] for c in CATEGORICAL for v in levels[c][1:]]
        return np.hstack([rows[NUMERIC].to_numpy(dtype=float), *known])

    x, y = encoded(fit), fit["min_price_log"].to_numpy()
    units = np.r_[[1.0, 1e4, 10, 100], np.ones(x.shape[1] - 4)]
    away = x - x.mean(axis=0)
    _, values, directions = np.linalg.svd(away / units)
    free = (directions[np.r_[values, np.zeros(len(directions) - len(values))] < 1e-9 * values[0]] / units).T
    beta = np.linalg.lstsq(away / units, y - y.mean(), rcond=1e-9)[0] / units
    beta -= free @ np.linalg.lstsq(free, beta, rcond=None)[0]
    return y.mean() + (encoded(score) - x.mean(axis=0)) @ beta, x.shape[1]

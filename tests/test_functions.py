import math

import numpy as np
from pyspark.sql import functions as F

from evchunk.functions.binning import CategoryAxis, EdgesAxis, axis_bin, regular_bin
from evchunk.functions.predicates import num_ge


def test_bins_with_underflow_overflow_and_nan(spark):
    xs = [-1.0, 0.0, 10.0, 200.0, math.inf, math.nan, None]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r["b"] for r in df.select(regular_bin("x", 20, 0.0, 200.0).alias("b")).collect()]
    assert got == [0, 1, 2, 21, 21, None, None]


def test_nan_fails_cuts(spark):
    df = spark.createDataFrame([(math.nan,), (500.0,), (None,)], "x double")
    assert df.where(num_ge("x", 450.0)).count() == 1


def test_uneven_and_category_bins_match_numpy(spark):
    random = np.random.default_rng(3)
    edges = tuple(np.sort(random.exponential(100, 40)).tolist())
    values = [*random.exponential(120, 500).tolist(), *edges, float("nan"), float("inf"), None]
    colours = ["red", "blue", "grey", None]
    df = spark.createDataFrame([(i, v, colours[i % 4]) for i, v in enumerate(values)], "i int, x double, c string")
    binned = df.select("i", axis_bin(EdgesAxis("x", edges)).alias("x"), axis_bin(CategoryAxis("c", ("blue", "red"))).alias("c"))
    for row in binned.collect():
        value = values[row["i"]]
        missing = value is None or np.isnan(value)
        assert row["x"] == (None if missing else np.searchsorted(edges, value, side="right"))
        assert row["c"] == (2, 1, 0, None)[row["i"] % 4]

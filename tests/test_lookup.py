import math
import random

import pytest

from evchunk.operators.lookup import validate_corrections, with_factor, with_grid_factor

SCHEMA = "corr_name string, variable string, lo double, hi double, factor double"


def first_fitting(ranges, x):
    if x is None or math.isnan(x):
        return None
    fitting = [(lo, math.inf if hi is None else hi, f) for lo, hi, f in ranges if lo <= x < (math.inf if hi is None else hi)]
    return min(fitting)[2] if fitting else None


@pytest.mark.parametrize("n", [1, 7, 600, 10000])
def test_factor_of_the_first_range_holding_the_value(spark, n):
    random.seed(n)
    edges = sorted(random.uniform(-50, 1000) for _ in range(n + 1))
    ranges = [(a, b + random.choice([0, 0, 3]), i / 8) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
    ranges += [(edges[-1] + 5, None, 99.0), (edges[0] - 3, edges[0] - 3, 77.0)]
    corrections = spark.createDataFrame([("c", "x", *r) for r in ranges] + [("d", "x", 0.0, None, 5.0)], SCHEMA)
    values = [None, math.nan, math.inf, -math.inf, edges[0], edges[-1], 1e300] + [random.uniform(-60, 1020) for _ in range(300)]
    events = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = {r["i"]: r["f"] for r in with_factor(events, corrections, "c", "x", "f").collect()}
    assert got == {i: first_fitting(ranges, v) for i, v in enumerate(values)}
    assert with_factor(events, corrections, "absent", "x", "f").where("f is not null").isEmpty()


def test_factor_of_the_cell_holding_two_values(spark):
    random.seed(1)
    cells = []
    xs = sorted(random.expovariate(0.01) for _ in range(25))
    for x_lo, x_hi in zip(xs, [*xs[1:], None]):
        ys = sorted(random.uniform(-3, 3) for _ in range(20))
        cells += [("g", "x", x_lo, x_hi, "y", *y, random.random()) for y in zip(ys, [*ys[1:], None]) if random.random() < 0.9]
    schema = "corr_name string, x_variable string, x_lo double, x_hi double, y_variable string, y_lo double, y_hi double, factor double"
    grid = spark.createDataFrame([*cells, ("other", "x", 0.0, None, "z", 0.0, None, 1.0)], schema)
    points = [(random.expovariate(0.01), random.uniform(-4, 4)) for _ in range(400)]
    points += [(cells[9][2], cells[9][5]), (None, 0.0), (1.0, math.nan), (math.inf, 0.0), (-1.0, 0.0)]
    events = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "i int, x double, y double")

    def factor(x, y):
        if x is None or math.isnan(y):
            return None
        top = lambda edge: math.inf if edge is None else edge
        return next((c[7] for c in cells if c[2] <= x < top(c[3]) and c[5] <= y < top(c[6])), None)

    got = {r["i"]: r["f"] for r in with_grid_factor(events, grid, "g", "f").collect()}
    assert got == {i: factor(*p) for i, p in enumerate(points)}
    with pytest.raises(ValueError):
        with_grid_factor(events, grid, "absent", "f")


def test_empty_ranges_do_not_overlap(spark):
    rows = [("c", "x", 0.0, 10.0, 1.0), ("c", "x", 5.0, 5.0, 1.0), ("c", "x", 9.0, 12.0, 1.0)]
    assert validate_corrections(spark.createDataFrame(rows, SCHEMA)).first()["n_overlaps"] == 1

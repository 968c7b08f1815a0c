"""Iterated peak finding: a two-sigma window mean and spread, repeated until stable.

Each round is one Spark aggregation over the selected values (a partial
aggregation per task, one tiny shuffle); only the per-group mean and spread, a
few numbers per group, come back to the driver between rounds.  The selected
values are written once to the checkpoint folder, so rounds reread a small
table instead of the whole store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evchunk.context import checked_broadcast, checkpointed


def iterate_peak(
    values: DataFrame, value: str, by: str = "dataset", tol: float = 1e-6, max_rounds: int = 100,
    n_sigma: float = 2.0,
) -> DataFrame:
    """Per group with at least two values: final mean, population sigma, window count, rounds."""
    spark = values.sparkSession
    data = checkpointed(values.select(by, F.col(value).cast("double").alias("x")))
    start = data.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("m"), F.stddev_pop("x").alias("s")
    ).where(F.col("n") >= 2)
    state = {r[by]: {"m": r["m"], "s": r["s"], "n": r["n"], "rounds": 0, "done": False} for r in start.collect()}
    for _ in range(max_rounds):
        active = {k: v for k, v in state.items() if not v["done"]}
        if not active:
            break
        params = spark.createDataFrame(
            [(k, v["m"] - n_sigma * v["s"], v["m"] + n_sigma * v["s"]) for k, v in active.items()],
            f"{by} string, lo double, hi double",
        )
        window = data.join(checked_broadcast(spark, params, len(active)), by).where(
            (F.col("x") >= F.col("lo")) & (F.col("x") <= F.col("hi"))
        )
        stats = window.groupBy(by).agg(
            F.count(F.lit(1)).alias("n"), F.avg("x").alias("m"), F.stddev_pop("x").alias("s")
        ).collect()
        got = {r[by]: r for r in stats}
        for k, v in active.items():
            v["rounds"] += 1
            r = got.get(k)
            if r is None:
                v["n"], v["done"] = 0, True
                continue
            dm, ds = abs(r["m"] - v["m"]), abs(r["s"] - v["s"])
            v["m"], v["s"], v["n"] = r["m"], r["s"], r["n"]
            if dm < tol and ds < tol:
                v["done"] = True
    rows = [(k, v["m"], v["s"], int(v["n"]), int(v["rounds"])) for k, v in state.items()]
    return spark.createDataFrame(
        rows, f"{by} string, mean_msd double, sigma_msd double, n_window bigint, iterations int"
    )

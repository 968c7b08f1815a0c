import math

import numpy as np
from pyspark.sql import functions as F

from evchunk.functions.predicates import num_gt
from evchunk.operators.chunking import load_event_store
from evchunk.operators.fitting import iterate_peak
from evchunk.operators.histogram import rebin_min_content
from evchunk.operators.lookup import validate_corrections
from evchunk.operators.sketches import approx_distinct, approx_quantiles
from evchunk.plans.classifier import vtag_classifier_job


def test_quantiles_obey_rank_bound(spark, sf01):
    store = load_event_store(spark, sf01)
    msd = store.where(num_gt("AK8Puppijet0_msd", 0.0)).select("dataset", "AK8Puppijet0_msd")
    got = approx_quantiles(msd, "AK8Puppijet0_msd").collect()
    values = {}
    for r in msd.collect():
        values.setdefault(r["dataset"], []).append(r["AK8Puppijet0_msd"])
    for r in got:
        v = np.sort(np.array(values[r["dataset"]]))
        n = len(v)
        x = r["AK8Puppijet0_msd_q"]
        assert x in set(v.tolist())
        lo = np.searchsorted(v, x, "left") + 1
        hi = np.searchsorted(v, x, "right")
        best = min(abs(rank - r["q"] * n) for rank in (lo, hi, min(max(round(r["q"] * n), lo), hi)))
        assert best <= 0.01 * n + 1


def test_distinct_estimate_within_five_percent(spark, sf01):
    store = load_event_store(spark, sf01)
    est = {r["dataset"]: r["n_distinct_est"] for r in approx_distinct(store, ["runNum", "lumi", "evt"]).collect()}
    exact = {
        r["dataset"]: r["n"]
        for r in store.groupBy("dataset").agg(F.countDistinct("runNum", "lumi", "evt").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for k in exact:
        assert abs(est[k] - exact[k]) <= 0.05 * exact[k]


def _peak_brute(x, tol=1e-6, rounds=100):
    m, s = x.mean(), x.std()
    done = 0
    for i in range(1, rounds + 1):
        w = x[(x >= m - 2 * s) & (x <= m + 2 * s)]
        m2, s2 = w.mean(), w.std()
        done = i
        stop = abs(m2 - m) < tol and abs(s2 - s) < tol
        m, s = m2, s2
        if stop:
            break
    return m, s, len(w), done


def test_peak_fit_matches_numpy(spark):
    rng = np.random.default_rng(5)
    # Made-up masses: a peak near 125 on a flat background.
    xs = np.concatenate([rng.normal(125, 10, 400), rng.uniform(40, 200, 200)])
    df = spark.createDataFrame([("s", float(v)) for v in xs], "dataset string, m double")
    r = iterate_peak(df, "m").first()
    m, s, n, it = _peak_brute(xs)
    assert math.isclose(r["mean_msd"], m, rel_tol=1e-9) and math.isclose(r["sigma_msd"], s, rel_tol=1e-9)
    assert (r["n_window"], r["iterations"]) == (n, it)


def _rebin_brute(counts, min_n):
    groups, cur = [], []
    for b, n in counts:
        cur.append((b, n))
        if sum(c for _, c in cur) >= min_n:
            groups.append(cur)
            cur = []
    if cur:
        if groups:
            groups[-1] += cur
        else:
            groups.append(cur)
    return [(10.0 * (g[0][0] - 1), 10.0 * g[-1][0], sum(c for _, c in g)) for g in groups]


def test_rebin_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = []
    for ds in ("a", "b", "c"):
        for b in range(0, 22):
            if rng.random() < 0.7:
                rows.append((ds, b, int(rng.integers(0, 40)), 1.0))
    rows.append(("e", 0, 5, 1.0))  # no event in bins 1..20
    hist = spark.createDataFrame(rows, "dataset string, bin bigint, n bigint, sumw double")
    got = {}
    for r in rebin_min_content(hist, 50, 20, 10.0).collect():
        got.setdefault(r["dataset"], []).append((r["lo_edge"], r["hi_edge"], r["n"]))
    for ds in ("a", "b", "c", "e"):
        counts = {b: n for d, b, n, _ in rows if d == ds and 1 <= b <= 20}
        want = _rebin_brute([(b, counts.get(b, 0)) for b in range(1, 21)], 50)
        assert sorted(got[ds]) == sorted(want)


def test_validate_corrections_brute_force(spark):
    # Made-up ranges: an overlap, a gap and an open top.
    rows = [
        ("c", "x", 0.0, 10.0, 1.0, 0.1),
        ("c", "x", 5.0, 20.0, 1.0, 0.1),
        ("c", "x", 30.0, None, 1.0, 0.1),
        ("d", "y", 0.0, 1.0, 1.0, 0.1),
        ("d", "z", 1.0, 2.0, 1.0, 0.1),
    ]
    df = spark.createDataFrame(rows, "corr_name string, variable string, lo double, hi double, factor double, factor_unc double")
    got = {r["corr_name"]: tuple(r) for r in validate_corrections(df).collect()}
    assert got["c"] == ("c", "x", 3, 1, 1, True, 0.0)
    assert got["d"] == ("d", None, 2, 0, 0, False, 0.0)


def _auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_tagger_separates_held_out_jets(spark, data_root):
    import os

    rows = vtag_classifier_job(spark, os.path.join(data_root, "sf0.1")).collect()
    labels = [r["label"] for r in rows]
    scores = [r["score"] for r in rows]
    assert all(0.0 <= s <= 1.0 for s in scores)
    if len(rows) >= 200 and 0 < sum(labels) < len(labels):
        assert _auc(labels, scores) >= 0.85

import math

import numpy as np

from evchunk.llm.neighbours import COMPARED_LEAST, COMPARED_SHARE, nearest_neighbours


def plain(rows, k=10):
    found = {}
    for q, x in rows.items():
        near = sorted((math.dist(x, y), i) for i, y in rows.items() if i != q)
        found[q] = [i for _, i in near[:k]]
    return found


def test_recall_against_brute_force(spark):
    random = np.random.default_rng(4)
    rows = {i: v.tolist() for i, v in enumerate(random.normal(size=(3000, 32)))}
    vectors = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>").repartition(2)
    queries = vectors.where("vec_id % 100 = 0")
    got = {}
    for r in nearest_neighbours(vectors, queries).collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
        assert math.isclose(r["score"], math.dist(rows[r["query_id"]], rows[r["vec_id"]]), rel_tol=1e-12)
    want = plain({i: rows[i] for i in rows})
    hits = [len(set(got[q]) & set(want[q])) / 10 for q in got]
    assert len(hits) == 30 and sum(hits) / len(hits) >= 0.9


def test_recall_where_a_tenth_is_compared(spark):
    vectors = np.random.default_rng(5).normal(size=(10000, 32))
    one_batch = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").coalesce(1)
    assert max(COMPARED_LEAST, COMPARED_SHARE * len(vectors)) == len(vectors) / 10
    got = {}
    for r in nearest_neighbours(one_batch, one_batch.where("vec_id % 200 = 0")).collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    hits = [len(found & set(np.argsort(((vectors - vectors[q]) ** 2).sum(axis=1))[1:11].tolist())) / 10 for q, found in got.items()]
    assert len(hits) == 50 and sum(hits) / len(hits) >= 0.9


def test_odd_vectors_take_no_part_and_ties_go_to_smaller_ids(spark):
    rows = [(i, [1.0, 0.0]) for i in range(0, 30)]
    rows += [(100, None), (200, [0.0, 0.0]), (300, [1.0, None]), (400, [float("nan"), 1.0]), (500, [float("inf"), 1.0]), (600, [1.0, 2.0, 3.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).orderBy("rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in got] == [(0, i, i, 0.0) for i in range(1, 11)]
    assert nearest_neighbours(vectors.where("vec_id < 3"), vectors.where("vec_id = 0")).count() == 2
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0

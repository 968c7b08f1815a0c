"""Classes compared with those of all pairs, on texts made up for the test."""

import os
import random
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from evchunk.llm import jaccard_join
from evchunk.llm.jaccard_join import PointTree, cells, jaccard_classes, size_classes
from evchunk.llm.storage import stored


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def classes(rows, percent=90):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group[root(i)] = root(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least.setdefault(root(i), []).append(key)
    return sorted((key, len(sets[i]), min(least[root(i)])) for i, (key, _) in enumerate(rows))


def made_up_rows():
    choose = random.Random(11)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t", "One", "one", "two words", "Two  Words", "e\x85e x y z"]
    for length in (4, 9, 10, 11, 12, 30, 60, 61, 200, 700):
        for _ in range(3):
            original = [choose.choice(words) for _ in range(length)]
            texts += [" ".join(original)] * 2
            for _ in range(12):
                copy = list(original)
                for _ in range(choose.randrange(1 + length // 40)):
                    copy[choose.randrange(len(copy))] = choose.choice(words)
                texts.append("\n".join(copy[choose.randrange(2 + length // 50) :]))
    choose.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("slice_rows", [jaccard_join.SLICE, 3])
def test_classes_equal_those_of_all_pairs(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(jaccard_join, "SLICE", slice_rows)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string").repartition(5)
    assert sorted(map(tuple, jaccard_classes(docs).collect())) == classes(rows)


def test_sets_at_the_threshold_share_a_cell():
    choose = np.random.default_rng(2)
    bounds = size_classes(90)
    for size in [9, 10, 18, 19, 20, 57, 90, 99, 100, 500, 1234]:
        for _ in range(20):
            both = np.unique(choose.integers(0, 2**64, size, dtype=np.uint64))
            differing = size // 9
            split = choose.integers(0, differing + 1)
            extra = choose.integers(0, 2**64, differing, dtype=np.uint64)
            a, b = np.unique(np.append(both, extra[:split])), np.unique(np.append(both, extra[split:]))
            assert len(np.intersect1d(cells(a, 90, bounds), cells(b, 90, bounds))) or (len(a), len(b)) == (size, size)


def test_tree_finds_all_points_within_the_bound():
    choose = np.random.default_rng(4)
    points = choose.poisson(choose.uniform(0.5, 4, (1000, 1)), (1000, jaccard_join.AXES)).astype(np.uint32)
    points[500:] = points[:500] + (choose.random((500, jaccard_join.AXES)) < 0.02)
    sizes = points.sum(axis=1).astype(np.int64)
    tree = PointTree(points, sizes)
    for i in range(0, 1000, 50):
        common = np.minimum(points, points[i]).sum(axis=1)
        want = np.flatnonzero(190 * common >= 90 * (sizes + sizes[i]))
        assert sorted(tree.near(points[i], sizes[i], 90)) == want.tolist()


def test_copies_that_differ_too_much_are_not_sent_to_be_verified(spark):
    original = [f"w{i}" for i in range(300)]
    texts = []
    for copy in range(20):
        words = list(original)
        for i in range(3):
            words[10 + 4 * (3 * copy + i)] = f"new{copy}-{i}"
        texts.append(" ".join(words))
    texts.append(texts[0] + " end")
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    sets = jaccard_join._full_sets(docs, docs.select(F.col("id").alias("node"), "id", F.xxhash64("text").alias("text_hash")), 3)
    in_one_cell = docs.selectExpr("7L AS cell", "id AS node", "id AS `group`", f"{len(texts)}L AS members")
    found = {tuple(sorted(pair)) for pair in jaccard_join._searched(in_one_cell, sets, 90).collect()}
    assert (0, 20) in found and len(found) < len(texts)


def test_cells_with_the_same_sets_are_searched_once(spark):
    rows = [(cell, node, node) for cell in (1, 2, 3) for node in (10, 11, 12)] + [(4, 10, 10), (4, 11, 11), (5, 10, 10), (5, 13, 10)]
    left = jaccard_join._unsettled(spark.createDataFrame(rows, "cell long, node long, group long"))
    assert sorted(map(tuple, left.select("cell", "node", "members").collect())) == [(1, 10, 3), (1, 11, 3), (1, 12, 3), (4, 10, 2), (4, 11, 2)]


def test_tables_kept_on_disk_take_less_room_than_the_texts(spark, monkeypatch):
    choose = random.Random(5)
    texts = []
    for _ in range(300):
        words = [f"word{choose.randrange(2000)}" for _ in range(500)]
        texts += [" ".join(words), " ".join([*words, "end"])]
    kept = {}

    def noted(df, name, *args):
        table = stored(df, name, *args)
        kept[name] = kept.get(name, 0) + sum(os.path.getsize(unquote(urlparse(f).path)) for f in table.inputFiles())
        return table

    monkeypatch.setattr(jaccard_join, "stored", noted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    assert jaccard_classes(docs).where("component_id = doc_id - doc_id % 2").count() == len(texts)
    assert sum(kept.values()) < sum(map(len, texts)), kept


def test_a_set_listed_twice_is_no_company_for_itself():
    rows = [(1, 5), (1, 5), (2, 5), (2, 6), (2, 6), (3, 7), (3, 7), (3, 8), (4, 9), (4, 9)]
    for size in (1, 2, 3, 10):
        parts = [rows[i : i + size] for i in range(0, len(rows), size)]
        batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part)], names=["cell", "name"]) for part in parts]
        found = [tuple(row.values()) for batch in jaccard_join._with_company(iter(batches)) for row in batch.to_pylist()]
        assert found == [(2, 5), (2, 6), (3, 7), (3, 8)]


def test_missing_and_repeated_keys(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(None, text), (None, text), (5, text + " 40"), (5, "other"), (5, None), (None, "alone")], "doc_id long, text string")
    got = sorted(map(str, map(tuple, jaccard_classes(docs).collect())))
    assert got == sorted(["(None, 38, 5)", "(None, 38, 5)", "(5, 39, 5)", "(5, 1, 5)", "(5, 0, 5)", "(None, 1, None)"])


def test_empty_table(spark):
    assert jaccard_classes(spark.createDataFrame([], "doc_id long, text string")).collect() == []

import random

import numpy as np
import pytest
import xxhash

from evchunk.llm.components import connected_components
from evchunk.llm.simhash import fingerprint, fingerprint_links, near_duplicate_groups, without_near_duplicates


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, distance=3):
    """Smallest member of each value's group, by comparing all pairs."""
    parent = {v: v for v in values}

    def top(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= distance:
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    return {v: top(v) for v in values}


@pytest.mark.parametrize("text", [None, "", " \t", "one", "One TWO", "É é ß x y", "a b c d " * 400, "a\x0bb\x1cc d e\xa0f g"])
def test_fingerprint_follows_its_definition(text):
    assert fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("bucket_rows", [4096, 3])
def test_links_connect_what_all_pairs_connect(spark, bucket_rows):
    random.seed(5)
    values = set()
    for _ in range(25):
        value = random.getrandbits(64)
        for _ in range(12):
            values.add(value)
            for bit in random.sample(range(64), random.randint(1, 4)):
                value ^= 1 << bit
    signed = np.array(sorted(values), dtype=np.uint64).view(np.int64).tolist()
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), bucket_rows=bucket_rows)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    want = plain_groups(values)
    unsigned = {v % (1 << 64): found.get(v, v) for v in signed}
    groups = {}
    for value, group in unsigned.items():
        groups.setdefault(group, set()).add(value)
    wanted = {}
    for value, group in want.items():
        wanted.setdefault(group, set()).add(value)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, wanted.values()))


def test_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d e", "x"), (2, "A b c d e", "y"), (2, "A b c d e", "y"), (9, None, "z"), (None, "", None), (3, "other words here", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, group string")
    groups = {(r["doc_id"], r["component_id"]) for r in near_duplicate_groups(docs).collect()}
    assert groups == {(5, 2), (2, 2), (9, 9), (None, 9), (3, 3)}
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [(2, "A b c d e", "y"), (3, "other words here", "x"), (9, None, "z")]
    assert without_near_duplicates(docs.limit(0)).count() == 0

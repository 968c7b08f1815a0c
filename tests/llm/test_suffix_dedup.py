import hashlib
import random
from collections import Counter

import pytest

from evchunk.llm import suffix_dedup
from evchunk.llm.suffix_dedup import COVER, COVER_PERIOD, documents_without_repeats, without_repeats


def plain(texts):
    """What remains of each text, its removed bytes and runs, by comparing all strings of 200 bytes."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + 200] for b in data for i in range(len(b) - 199))
    out = []
    for b in data:
        gone = {j for i in range(len(b) - 199) if seen[b[i : i + 200]] > 1 for j in range(i, i + 200)}
        left = bytes(x for i, x in enumerate(b) if i not in gone)
        out.append((len(b), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(left).hexdigest()))
    return sorted(out)


def letters(n):
    return "".join(random.choice("abcdé fg") for _ in range(n))


def test_cover_has_every_distance():
    assert {(a - b) % COVER_PERIOD for a in COVER for b in COVER} == set(range(COVER_PERIOD))


@pytest.mark.parametrize("block_bytes", [4 << 20, 2000])
def test_removes_what_stands_elsewhere(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", block_bytes)
    random.seed(3)
    shared, exact, short = letters(260), "x" * 200, "y" * 199
    texts = [None, "", "short", "z" * 700, short + "1" + letters(50), short + "2"]
    texts += [letters(random.randint(0, 400)) + shared[: random.randint(190, 260)] + letters(random.randint(0, 300)) for _ in range(25)]
    texts += [letters(33) + exact, exact + letters(71), letters(900)] + [letters(500)] * 3
    docs = spark.createDataFrame([(i % 9, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    got = without_repeats(docs, as_bytes=True).collect()
    rows = sorted((r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["text"]).hexdigest()) for r in got)
    assert rows == plain(texts)


def test_columns_stay(spark):
    docs = spark.createDataFrame([(1, "é" * 150, 7), (2, "é" * 150 + "end", 8), (None, None, None)], "doc_id long, text string, n_bytes long")
    out = documents_without_repeats(docs)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect()), key=str) == [(1, "", 7), (2, "end", 8), (None, "", None)]
    assert documents_without_repeats(docs.limit(0)).count() == 0


def test_pieces_of_long_passages(spark, monkeypatch):
    """Long copies, cut and altered copies of them, and short pieces that only they contain."""
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 3000)
    random.seed(8)
    long = [letters(4000) for _ in range(3)]
    texts = [*long, long[0], long[1] + letters(10) + long[1][900:2500]]
    for _ in range(40):
        source = random.choice(long)
        start = random.randrange(3700)
        piece = source[start : start + random.choice((150, 230, 400, 900, 3000))]
        middle = len(piece) // 3
        texts.append(letters(random.randrange(90)) + piece[:middle] + random.choice(("", "#")) + piece[middle:])
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    got = without_repeats(docs, as_bytes=True).collect()
    assert sorted((r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["text"]).hexdigest()) for r in got) == plain(texts)

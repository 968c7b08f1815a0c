"""Mined phrases compared with counting every phrase one by one, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from evchunk.llm import phrases

FOLD = {i: i + 32 for i in range(65, 91)}


def counted(rows, least, most):
    found, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for length in (1, 2, 3):
                found[lang or "und"].update(tuple(words[i : i + length]) for i in range(len(words) - length + 1))
    rows = set()
    for lang, count in found.items():
        ranked = []
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        around = Counter()
        for phrase, a in frequent.items():
            if len(phrase) == 3:
                for inner in (phrase[:2], phrase[1:]):
                    around[inner] = max(around[inner], a)
        for phrase, a in frequent.items():
            if len(phrase) == 2 and phrase in around and 100 * around[phrase] >= 50 * a:
                continue
            cuts = [(10**6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:most], 1):
            rows.add((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return rows


def made_up_rows():
    choose = random.Random(3)
    words = ["new", "York", "city", "Ärger", "the", "of", "\x1f", "a\x85b", "#", "x"]
    rows = [(choose.choice(["en", "de", None]), "".join(
        choose.choice(words) + choose.choice([" ", " ", "  ", "\t", ". ", "\n", "\r\n"]) for _ in range(choose.randrange(60)))) for _ in range(150)]
    return [*rows, ("en", None), ("en", ""), ("en", "new york city hall " * 3000), ("fr", "bon"), ("en", "New York"), ("en", "New York")]


@pytest.mark.parametrize("chunk_bytes,crowded", [(phrases.CHUNK_BYTES, phrases.CROWDED), (2000, 5)])
def test_phrases_equal_counting_one_by_one(spark, chunk_bytes, crowded):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, rank int").repartition(3)
    got = {tuple(r) for r in phrases.collocations(docs, most=40, chunk_bytes=chunk_bytes, crowded_from=crowded).collect()}
    assert got == counted(rows, 10, 40)


def test_crowded_and_sorted_tiles_give_the_same_counts():
    random_ranks = np.random.default_rng(1)
    heads = (random_ranks.pareto(0.5, 200_000) * 20).astype(np.int64) % 3_000_000
    tails = (random_ranks.pareto(0.5, 200_000) * 20).astype(np.int64) % 3_000_000
    want = Counter(zip(heads.tolist(), tails.tolist()))
    for crowded in (1, phrases.CROWDED, 1 << 40):
        got = phrases.count_pairs(heads, tails, crowded)
        assert dict(zip(zip(got.heads.tolist(), got.tails.tolist()), got.counts.tolist())) == want
        assert (got.heads[got.which] == heads).all() and (got.tails[got.which] == tails).all()


def test_scores_beyond_64_bits(spark):
    big = 3_000_000_000_000
    row = spark.createDataFrame([(big, big + 1, big + 2)], "a long, l long, r long")
    assert row.select(phrases._score("a", "l", "r")).first()[0] == 10**6 * big * big // ((big + 1) * (big + 2))


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_ranks_beyond_32_bits_are_kept():
    for ranks in ([-1, 0, 7], [-1, 1 << 40], []):
        assert phrases._unpacked(phrases._packed(np.array(ranks, dtype=np.int64)), len(ranks)).tolist() == ranks


def test_only_words_are_ranked_over_all_texts(spark, monkeypatch):
    """Four words make a phrase by way of pairs and triples, which are never matched with ranks from elsewhere."""
    ranked, calls = phrases.ranked, []
    monkeypatch.setattr(phrases, "ranked", lambda counted, *names: calls.append(names) or ranked(counted, *names))
    rows = [("en", "a b c d a b c e " * (i % 3 + 1)) for i in range(12)]
    found, _ = phrases.frequent_phrases(spark.createDataFrame(rows, "lang string, text string"), 4, 10, chunk_bytes=60)
    want = Counter()
    for _, text in rows:
        words = text.split()
        want.update(" ".join(words[i : i + n]) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    assert {r["phrase"]: r["count"] for r in found.collect()} == {p: n for p, n in want.items() if n >= 10}
    assert calls == [("words",)]

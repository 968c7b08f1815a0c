import random
import re
from collections import Counter

from evchunk.llm.quality_rules import estimate, keep_good_documents, with_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
    )


def test_statistics_follow_their_definition(spark):
    random.seed(1)
    texts = [None, "", " \n ", "a", "a b c", "a b c a b c", "x x x x x", "\n\nq\nq\n q\r\nq\r\n", "é|<b> \x0b\x0c&  😀 $", "\x1cone\xa0two three"]
    texts += [" ".join(random.choice("abcd") for _ in range(random.randint(1, 60))) for _ in range(60)]
    texts += ["w " * 20000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for r in with_statistics(docs).collect():
        got = tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert got == plain(texts[r["doc_id"]]), texts[r["doc_id"]]


def test_estimation_keeps_a_clean_corpus_whole_and_splits_a_mixed_one():
    names = ["a", "b", "c"]
    clean = estimate({(1, 1, 1): 90, (0, 1, 1): 10}, names)
    mixed = estimate({(1, 1, 1): 900, (-1, -1, 1): 80, (1, 0, 1): 20}, names)

    def log_odds(model, votes):
        return model.prior + sum(model.weights[n][v] for n, v in zip(names, votes))

    assert log_odds(clean, (1, 1, 1)) > 0 and log_odds(clean, (0, 1, 1)) > 0
    assert log_odds(mixed, (1, 1, 1)) > 0 > log_odds(mixed, (-1, -1, 1))


def test_rejects_symbol_junk_and_keeps_prose(spark):
    random.seed(2)

    def words(n):
        return ["".join(random.choice("aeinorst") for _ in range(random.randint(3, 8))) for _ in range(n)]

    prose = [(i, " ".join(words(120)), 1) for i in range(60)]
    junk = [(100 + i, " ".join(w + "*** |" for w in words(120)), 2) for i in range(8)]
    docs = spark.createDataFrame([*prose, *junk, (None, None, None), (200, "too short", 3)], "doc_id long, text string, n_words int")
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == prose
    assert keep_good_documents(docs.limit(0)).count() == 0


def test_statistics_of_the_filter_are_computed_once(spark):
    docs = spark.createDataFrame([(i, "some words " * 60) for i in range(20)], "doc_id long, text string")
    plan = keep_good_documents(docs)._jdf.queryExecution().executedPlan().toString()
    assert "xxhash64" not in plan and "split(" not in plan


def test_texts_are_kept_in_a_dense_format_between_steps(spark):
    docs = spark.createDataFrame([(i, "some words " * 60) for i in range(20)], "doc_id long, text string")
    files = keep_good_documents(docs).inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)

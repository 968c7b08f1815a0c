import numpy as np

from evchunk.llm.url_filter import RULES, DigestArray, with_verdicts


def test_longest_fitting_rule_decides(spark):
    cases = {
        None: ("", "", None, "allow"),
        "no scheme/en/": ("", "", None, "allow"),
        "http://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "x://y.org/fr/://net/": ("y.org", "/fr/://net/", "org/fr/", "allow"),
        "http://net?x": ("net", "", None, "allow"),
        "http://net:80/": ("net:80", "/", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases] * 2, "url string, verdict string")
    rules = spark.createDataFrame([*RULES.items(), (None, "block"), ("net/", "allow")], "rule string, verdict string")
    got = with_verdicts(pages, rules).collect()
    assert len(got) == 2 * len(cases)
    for r in got:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == cases[r["url"]]
    none = with_verdicts(pages, rules.limit(0)).select("verdict").distinct().collect()
    assert [r["verdict"] for r in none] == ["allow"]
    assert with_verdicts(pages.limit(0), rules).count() == 0


def test_strings_with_one_digest_are_told_apart(spark, tmp_path):
    import xxhash

    digest = int(np.uint64(xxhash.xxh64_intdigest(b"b/", 42)).view(np.int64))
    rows = [(digest, "a/", "allow"), (digest, "b/", "block")]
    spark.createDataFrame(rows, "digest long, rule string, verdict string").coalesce(1).write.parquet(str(tmp_path / "rules"))
    array_dir = tmp_path / "array"
    array_dir.mkdir()
    DigestArray.write(str(array_dir), [str(next((tmp_path / "rules").glob("part-*.parquet")))])
    array = DigestArray(str(array_dir))
    assert array.find([b"b/", b"c/"]).tolist() == [1, -1]
    assert array.blocks(1)

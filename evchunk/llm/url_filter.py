"""URL rules looked up in a memory-mapped array of sorted digests.

A rule is a host and the start of a path, such as ``example.net/en/``, with a verdict.
It fits urls of its host and all subdomains whose path starts with the rule's; of several
that fit, the longest decides, and a url that none fits is allowed.

Spark sorts the rules by 64-bit xxhash and writes them to the shared scratch folder.
Each worker fetches those files once and lays them out as arrays on its disk, which all
its Python processes map into memory, so that a list of any length costs no heap.  A url
gives one key for each of its parent domains and each path length that rules have; a
vectorised binary search finds the digests, and the stored rule is compared in full, so
that two strings with one digest are told apart.

Defined results for odd input: a null url, or one without ``://``, has an empty host and
path and is allowed; a rule given twice counts once, and ``block`` wins if the two disagree;
no rules at all allow everything; other columns are kept, those named like an output replaced.
"""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evchunk.context import scratch_path, ship_package
from evchunk.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
HASH_SEED = 42
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}


class DigestArray:
    """Rules sorted by digest, in memory-mapped files of one folder."""

    def __init__(self, folder: str):
        self._digests, self._ends, self._blocked, self.path_lengths = (
            np.load(os.path.join(folder, f"{name}.npy"), mmap_mode="r")
            for name in ("digests", "ends", "blocked", "path_lengths")
        )
        self._text = np.memmap(os.path.join(folder, "text"), dtype=np.uint8, mode="r") if len(self._digests) else None

    @staticmethod
    def write(folder: str, files: list[str]) -> None:
        """Lay out Parquet files of ``digest, rule, verdict``, together sorted by digest."""
        n = sum(pq.read_metadata(f).num_rows for f in files)
        arrays = {
            name: np.lib.format.open_memmap(os.path.join(folder, f"{name}.npy"), "w+", kind, (n,))
            for name, kind in (("digests", np.int64), ("ends", np.int64), ("blocked", np.bool_))
        }
        at = size = 0
        lengths: set[int] = set()
        with open(os.path.join(folder, "text"), "wb") as text:
            for batch in (b for f in files for b in pq.ParquetFile(f).iter_batches()):
                rules = [r.encode() for r in batch.column("rule").to_pylist()]
                ends = size + np.cumsum([len(r) for r in rules], dtype=np.int64)
                part = slice(at, at + len(rules))
                arrays["digests"][part] = batch.column("digest").to_numpy()
                arrays["ends"][part] = ends
                arrays["blocked"][part] = [v == BLOCK for v in batch.column("verdict").to_pylist()]
                lengths.update(len(r.decode()) - len(r.decode().partition("/")[0]) for r in rules)
                text.write(b"".join(rules))
                at, size = part.stop, int(ends[-1]) if len(ends) else size
        np.save(os.path.join(folder, "path_lengths.npy"), np.array(sorted(lengths), dtype=np.int64))

    def rule(self, i: int) -> bytes:
        return self._text[self._ends[i - 1] if i else 0 : self._ends[i]].tobytes()

    def blocks(self, i: int) -> bool:
        return bool(self._blocked[i])

    def find(self, keys: list[bytes]) -> np.ndarray:
        """Position of each key among the rules, or -1."""
        wanted = np.array([xxhash.xxh64_intdigest(k, HASH_SEED) for k in keys], dtype=np.uint64).view(np.int64)
        first = np.searchsorted(self._digests, wanted)
        found = np.full(len(keys), -1, dtype=np.int64)
        hits = np.flatnonzero(self._digests[np.minimum(first, len(self._digests) - 1)] == wanted) if len(self._digests) else []
        for k in hits:
            i = first[k]
            while i < len(self._digests) and self._digests[i] == wanted[k]:
                if self.rule(i) == keys[k]:
                    found[k] = i
                    break
                i += 1
        return found


@lru_cache(maxsize=4)
def _rules_on_this_machine(name: str, files: tuple[str, ...]) -> DigestArray:
    """Open the arrays, making them first if no other process here has."""
    root = os.path.abspath(SparkFiles.getRootDirectory())
    folder = os.path.join(root, name)
    if not os.path.isdir(folder):
        own = tempfile.mkdtemp(prefix=f"{name}-", dir=root)
        DigestArray.write(own, [SparkFiles.get(f) for f in files])
        try:
            os.rename(own, folder)
        except OSError:
            shutil.rmtree(own)
    return DigestArray(folder)


def _send_rules(rules: DataFrame) -> tuple[str, tuple[str, ...]]:
    """Sort ``rule, verdict`` by digest, write them, and have every worker fetch the files."""
    spark = rules.sparkSession
    path = scratch_path(spark, "url-rules")
    single = rules.where("rule is not null").groupBy("rule").agg(F.max("verdict").alias("verdict"))
    single.select(F.xxhash64("rule").alias("digest"), "rule", "verdict").orderBy("digest").write.parquet(path)
    files = sorted(spark.read.schema("digest long, rule string, verdict string").parquet(path).inputFiles())
    for file in files:
        spark.sparkContext.addFile(file)
    return os.path.basename(path), tuple(os.path.basename(f) for f in files)


def url_parts(url: Column) -> dict[str, Column]:
    """``host`` and ``path`` of a url, as columns."""
    given = F.coalesce(url.cast("string"), F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return {
        "host": F.translate(F.regexp_extract(given, pattern, 1), UPPER, LOWER),
        "path": F.regexp_extract(given, pattern, 2),
    }


def _keys(host: str, path: str, path_lengths: list[int]) -> Iterator[str]:
    starts = [path[:n] for n in path_lengths if n <= len(path)]
    while host:
        for start in starts:
            yield host + start
        host = host.partition(".")[2]


def with_verdicts(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, the deciding ``rule`` (or null) and the ``verdict``."""
    ship_package(pages.sparkSession)
    name, files = _send_rules(rules)

    @F.pandas_udf("rule string, verdict string")
    def decide(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        array = _rules_on_this_machine(name, files)
        lengths = array.path_lengths.tolist()
        keys = [[k.encode() for k in _keys(h, p, lengths)] for h, p in zip(hosts, paths)]
        found = iter(array.find([k for of_url in keys for k in of_url]).tolist())
        decided = []
        for of_url in keys:
            fitting = [(len(k.decode()), len(k), i) for k, i in zip(of_url, found) if i >= 0]
            best = max(fitting)[2] if fitting else None
            if best is None:
                decided.append((None, ALLOW))
            else:
                decided.append((array.rule(best).decode(), BLOCK if array.blocks(best) else ALLOW))
        return pd.DataFrame(decided, columns=["rule", "verdict"])

    judged = pages.withColumns(url_parts(F.col(url))).withColumn("_decided", decide("host", "path"))
    return judged.withColumns({c: F.col(f"_decided.{c}") for c in ("rule", "verdict")}).drop("_decided")


def url_verdicts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    rules = spark.createDataFrame(list(RULES.items()), "rule string, verdict string")
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return with_verdicts(pages, rules).select("page_id", "host", "path", "rule", "verdict")

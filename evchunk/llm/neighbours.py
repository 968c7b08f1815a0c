"""Approximate nearest neighbours with a permutation index.

A few hundred vectors serve as pivots.  Every vector is represented by the order in which
it sees the pivots, nearest first, and vectors that are close see them in much the same
order.  The index holds one inverted file per pivot: the place the pivot takes for each
vector.  A query reads the files of its nearest pivots only, adds up how far each vector's
places are from its own (the footrule distance), and compares the vectors with the
smallest sums by their true distance.

Each task indexes the vectors of its partition where they are; vectors are not shuffled.
Queries come in blocks of bounded size, one pass over the index each, and a task returns
only its best candidates per query.

Defined results for odd input: vectors that are null, zero, of another length than most, or hold
null or non-finite components take no part; a query with fewer candidates than asked for
returns them all; equal distances are ordered by id; several rows with one id are one query and
never its own neighbours; an empty table gives an empty result; extra columns are not read.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evchunk.context import ship_package
from evchunk.sources.tables import read_table

NEIGHBOURS = 10
#: Pivots, and the bounded sample of vectors they are chosen from.
PIVOTS = 256
PIVOT_SAMPLE = 2048
#: How many of its nearest pivots' files a query reads.
FILES_READ = 96
#: Share of the vectors whose true distance is computed, and the least number of them.
COMPARED_SHARE = 0.1
COMPARED_LEAST = 500
#: Queries sent to the tasks at once.
QUERY_BLOCK = 16384

FOUND = "query_id long, vec_id long, score double"


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``vec_id, v`` of the vectors that take part, components in double precision."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(key).cast("long").alias("vec_id"), v.alias("v")).where(
        F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0)
    )


def choose_pivots(vectors: DataFrame) -> np.ndarray:
    """Different vectors from a fixed sample, all of the sample's most common length."""
    sample = [r["v"] for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).collect()]
    if not sample:
        return np.empty((0, 0))
    length = Counter(map(len, sample)).most_common(1)[0][0]
    different = dict.fromkeys(tuple(v) for v in sample if len(v) == length)
    return np.array(list(different)[:PIVOTS])


def pivot_order(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Per vector, the pivots from nearest to farthest."""
    return np.argsort((pivots**2).sum(axis=1) - 2 * vectors @ pivots.T, axis=1, kind="stable")


class PermutationIndex:
    """The inverted files of one batch of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self._ids, self._vectors = ids[by_id], vectors[by_id]
        order = pivot_order(self._vectors, pivots)
        places = np.empty(order.shape, dtype=np.int16)
        np.put_along_axis(places, order, np.arange(len(pivots), dtype=np.int16)[None, :], axis=1)
        self._files = np.ascontiguousarray(places.T)

    def search(self, query_id: int, query: np.ndarray, order: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the best ``k`` found."""
        n = len(self._ids)
        near = order[:FILES_READ]
        apart = np.abs(self._files[near] - np.arange(len(near), dtype=np.int16)[:, None]).sum(axis=0, dtype=np.int64)
        # Ids ascend, so that of equal sums the smaller ids come first.
        ranked = apart * n + np.arange(n)
        compared = min(n, max(COMPARED_LEAST, math.ceil(COMPARED_SHARE * n)))
        chosen = np.argpartition(ranked, compared - 1)[:compared]
        chosen = chosen[self._ids[chosen] != query_id]
        distances = np.sqrt(((self._vectors[chosen] - query) ** 2).sum(axis=1))
        best = np.lexsort((self._ids[chosen], distances))[:k]
        return self._ids[chosen][best], distances[best]


def _search_block(vectors: DataFrame, pivots: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """Each partition's best candidates for one block of queries."""
    sent = vectors.sparkSession.sparkContext.broadcast((pivots, ids, queries, pivot_order(queries, pivots)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots, ids, queries, orders = sent.value
        best: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, np.int64), np.empty(0))] * len(ids)
        for batch in batches:
            if not batch.num_rows:
                continue
            index = PermutationIndex(
                batch.column("vec_id").to_numpy(zero_copy_only=False),
                batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1),
                pivots,
            )
            for i, (query_id, query, order) in enumerate(zip(ids, queries, orders)):
                both = [np.concatenate(x) for x in zip(best[i], index.search(query_id, query, order, k))]
                first = np.lexsort(both)[:k]
                best[i] = both[0][first], both[1][first]
        rows = [
            np.repeat(ids, [len(b[0]) for b in best]),
            np.concatenate([b[0] for b in best]),
            np.concatenate([b[1] for b in best]),
        ]
        yield pa.RecordBatch.from_arrays([pa.array(r) for r in rows], names=["query_id", "vec_id", "score"])

    return vectors.where(F.array_size("v") == pivots.shape[1]).mapInArrow(run, FOUND)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows of ``vectors`` found for each row of ``queries``."""
    spark = vectors.sparkSession
    ship_package(spark)
    usable = usable_vectors(vectors, key, vector)
    pivots = choose_pivots(usable)
    asked = usable_vectors(queries, key, vector)
    found = spark.createDataFrame([], FOUND)
    if len(pivots):
        asked = asked.where(F.array_size("v") == pivots.shape[1]).groupBy("vec_id").agg(F.min("v").alias("v"))
        n_blocks = math.ceil(asked.count() / QUERY_BLOCK)
        for block in range(n_blocks):
            rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == block).orderBy("vec_id").collect()
            if rows:
                ids, sent = np.array([r["vec_id"] for r in rows]), np.array([r["v"] for r in rows])
                found = found.union(_search_block(usable, pivots, ids, sent, k))
    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(nearest_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_neighbours_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))

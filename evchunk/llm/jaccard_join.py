"""Documents that share nearly all their word shingles, found exactly.

A document is the set of its distinct shingles.  Two documents are linked if the sets have
at least ``percent`` hundredths of their union in common, and classes are the connected
components of those links.

*Which documents meet.*  Linked sets differ in few shingles.  Shingles are hashed into one
group more than that, so the two sets agree in all of some group.  Every set is listed under
the contents of each of its groups, in the size class of its own and, if larger sets linked
with it may lie there, in the next.  Linked sets thus meet in at least one such cell.  Cells are
many, so they are made from the texts where they are dealt out and never kept; only those with
company are.

*Which of them are compared.*  For every set in a cell with company, shingles are also hashed
into ``AXES`` groups whose counts make it a point in space.  The minima of two points' counts,
summed, bound what the sets can have in common, and so does the upper corner of a box of
points.  An R-tree over the points of a cell therefore finds all sets that may be near enough.
Of a pair so found, ``BITS`` finer groups are compared by whether they hold an odd number of
shingles.  Each group where the sets disagree holds a shingle that only one of them has, so a
pair with too many is dropped.  The rest are verified on the full sets, made anew from the
texts, which take less room than the hashes of their shingles.

*How groups of copies stay cheap.*  Equal sets are one set from the start.  Each set is first
compared with the one that, of all it meets, meets most others; that links a copied original to
all its copies at once.  Only cells that still hold several classes are searched in full, cut
into slices of ``SLICE`` sets, and never for links within a class.  Near copies meet in many
cells; of cells with the same sets, one is searched.

Defined results for odd input: a text with fewer words than a shingle makes one shingle; a
null text or one without words makes none and is linked with nothing; a null key is judged but
never names a class with other keys; rows with equal keys are separate rows; an empty table
gives an empty result; extra columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evchunk.context import checked_broadcast, ship_package
from evchunk.llm.components import connected_components
from evchunk.llm.storage import stored
from evchunk.sources.tables import read_table

SHINGLE_WORDS = 3
PERCENT = 90
AXES = 64
BITS = 2048
SLICE = 1024
#: Boxes, or points, in a box of the tree.
FAN = 16
#: How often sets are compared with the best connected one they meet before cells are searched in full.
FIRST_ROUNDS = 2
#: Cells in one batch on their way to the shuffle.
BATCH_CELLS = 1 << 18
STEP = np.uint64(0x9E3779B97F4A7C15)


def _scattered(values: np.ndarray) -> np.ndarray:
    """Each number turned into one that looks random; different ones stay different."""
    for shift in (32, 29, 32):
        values = (values ^ (values >> np.uint64(shift))) * STEP
    return values ^ (values >> np.uint64(32))


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the word shingles; only ASCII letters are folded and only ASCII white space splits."""
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, dtype=np.uint64)
    # Each byte, the space after a word included, gives a number for its value and place in the word; a word is their sum.
    data = np.frombuffer(b" ".join([*found, b""]), dtype=np.uint8)
    ends = np.flatnonzero(data == ord(" ")) + 1
    starts = np.concatenate(([0], ends[:-1]))
    place = np.arange(len(data)) - np.repeat(starts, ends - starts)
    each = np.add.reduceat(_scattered((place * 256 + data + 1).astype(np.uint64)), starts)
    length = min(words, len(found))
    count = len(found) - length + 1
    mixed = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        mixed = _scattered(mixed) + each[i : i + count]
    mixed = np.sort(_scattered(mixed))
    return mixed[np.concatenate(([True], mixed[1:] != mixed[:-1]))]


def size_classes(percent: int, largest: int = 1 << 40) -> np.ndarray:
    """Lower bounds of the size classes; sets of linked documents lie in the same class or in neighbouring ones."""
    bounds = [1]
    while bounds[-1] <= largest:
        # As wide as two steps between linked sizes: most sets then need no listing in the next class.
        bounds.append((bounds[-1] * 100 // percent + 1) * 100 // percent + 1)
    return np.array(bounds)


def cells(hashes: np.ndarray, percent: int, bounds: np.ndarray) -> np.ndarray:
    """The cells a set is listed in: one for each group of shingles, in one or two size classes."""
    own = int(np.searchsorted(bounds, len(hashes), side="right")) - 1
    reaches_next = 100 * len(hashes) >= percent * int(bounds[own + 1])
    found = []
    for size_class in range(own, own + 1 + reaches_next) if len(hashes) else ():
        # The most shingles that only one of two linked sets has, if both are as large as the class allows.
        differing = 2 * (int(bounds[size_class + 1]) - 1) * (100 - percent) // (100 + percent)
        if not differing:
            continue
        group = (hashes >> np.uint64(32)) % np.uint64(differing + 1)
        order = np.argsort(group)
        sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(hashes[order])))
        ends = sums[np.searchsorted(group[order], np.arange(differing + 2))]
        names = np.arange(differing + 1, dtype=np.uint64) + np.uint64(size_class << 32)
        found.append((ends[1:] - ends[:-1]) ^ (names + np.uint64(1)) * STEP)
    return np.concatenate(found).view(np.int64) if found else np.empty(0, dtype=np.int64)


def _digest(hashes: np.ndarray) -> bytes:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def _names(digests: list[bytes]) -> np.ndarray:
    """Half of each digest, by which sets are called while they look for company."""
    return np.frombuffer(b"".join(digests), dtype=np.int64)[::2]


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """One row for each row ``id, text``: its set's size, digest and name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests = [], []
            for text in batch.column("text"):
                hashes = shingle_hashes(text.as_py(), words)
                sizes.append(len(hashes))
                digests.append(_digest(hashes))
            made = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(_names(digests))]
            kept = ["row", "id", "text_hash"]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *made], names=[*kept, "n_shingles", "digest", "name"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "id", F.xxhash64("text").alias("text_hash"), "text")
    made = [F.lit(0).cast("long").alias("n_shingles"), F.lit(b"").alias("digest"), F.lit(0).cast("long").alias("name")]
    return rows.mapInArrow(run, rows.drop("text").select("*", *made).schema)


def listed_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``cell, name`` for every cell of every set; of equal sets in a task, one is listed."""
    bounds = size_classes(percent)

    def listed(digests: list[bytes], found: list[np.ndarray]) -> pa.RecordBatch:
        names = np.repeat(_names(digests), [len(c) for c in found])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(names)], names=["cell", "name"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        digests, found, waiting = [], [], 0
        for batch in batches:
            for text in batch.column("text"):
                hashes = shingle_hashes(text.as_py(), words)
                digest = _digest(hashes)
                if digest in seen:
                    continue
                seen.add(digest)
                digests.append(digest)
                found.append(cells(hashes, percent, bounds))
                waiting += len(found[-1])
                if waiting >= BATCH_CELLS:
                    yield listed(digests, found)
                    digests, found, waiting = [], [], 0
        if found:
            yield listed(digests, found)

    return docs.select("text").mapInArrow(run, "cell long, name long")


def _with_company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by cell and name, each once, without those that are alone in their cell."""

    def rows(which: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(cell[which]), pa.array(name[which])], names=["cell", "name"])

    cell = name = np.empty(0, dtype=np.int64)
    met_before = False
    for batch in batches:
        if not batch.num_rows:
            continue
        # The last row waits, as the next batch may bring it company.
        cell, name = (np.concatenate((kept[-1:], batch.column(c).to_numpy())) for kept, c in ((cell, "cell"), (name, "name")))
        new = np.concatenate(([True], (cell[1:] != cell[:-1]) | (name[1:] != name[:-1])))
        cell, name = cell[new], name[new]
        equal = cell[1:] == cell[:-1]
        company = np.concatenate(([met_before], equal))
        met_before = bool(company[-1])
        yield rows(np.flatnonzero(company[:-1] | equal))
    if met_before:
        yield rows(np.array([len(cell) - 1]))


class PointTree:
    """An R-tree over count vectors; each level holds the upper corners of its boxes and their smallest sets."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        parts = [np.arange(len(points))]
        while len(parts[0]) > FAN:
            parts = [half for part in parts for half in self._halves(points, part)]
        self.order = np.concatenate(parts)
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > FAN:
            corners, smallest = self.levels[-1]
            starts = np.arange(0, len(corners), FAN)
            self.levels.append((np.maximum.reduceat(corners, starts), np.minimum.reduceat(smallest, starts)))

    @staticmethod
    def _halves(points: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inside = points[part]
        widest = int(np.argmax(inside.max(axis=0) - inside.min(axis=0)))
        middle = len(part) // 2
        order = np.argpartition(inside[:, widest], middle)
        return part[order[:middle]], part[order[middle:]]

    def near(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Points whose sets may have ``percent`` hundredths of the union in common with a set."""
        at = np.arange(len(self.levels[-1][0]))
        for level in range(len(self.levels) - 1, -1, -1):
            corners, smallest = self.levels[level]
            common = np.minimum(corners[at], point).sum(axis=1, dtype=np.int64)
            at = at[(100 + percent) * common >= percent * (size + smallest[at])]
            if level:
                at = (at[:, None] * FAN + np.arange(FAN)).reshape(-1)
                at = at[at < len(self.levels[level - 1][0])]
        return self.order[at]


def odd_groups(hashes: np.ndarray) -> np.ndarray:
    """One bit for each of ``BITS`` groups of shingles: whether it holds an odd number of them."""
    group = (hashes >> np.uint64(32)) & np.uint64(BITS - 1)
    return np.packbits(np.bincount(group.astype(np.int64), minlength=BITS) & 1)


class Members(NamedTuple):
    """Sets in cells, sorted by cell."""

    cell: np.ndarray
    node: np.ndarray
    group: np.ndarray
    asks: np.ndarray
    size: np.ndarray
    point: np.ndarray
    odd: np.ndarray

    def at(self, which: np.ndarray | slice) -> Members:
        return Members(*[column[which] for column in self])


def _few_differ(a: Members, b: Members, percent: int) -> np.ndarray:
    """Whether the groups that are odd in one set only leave room for a link."""
    differing = np.bitwise_count(a.odd ^ b.odd).sum(axis=-1, dtype=np.int64)
    return (100 + percent) * differing <= (100 - percent) * (a.size + b.size)


def _pairs_in_cell(members: Members, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of an asking set and another of a different class that may be near enough."""
    asking, others = members.at(members.asks), members.at(~members.asks)
    if not len(others.node):
        others = asking
    tree = PointTree(others.point, others.size)
    first, second = [members.node[:0]], [members.node[:0]]
    for i, node in enumerate(asking.node):
        one = asking.at(i)
        near = tree.near(one.point, one.size, percent)
        near = near[others.group[near] != one.group]
        if others is asking:
            near = near[others.node[near] > node]
        found = others.node[near[_few_differ(one, others.at(near), percent)]]
        first.append(np.full(len(found), node))
        second.append(found)
    return np.concatenate(first), np.concatenate(second)


def _candidates(percent: int):
    def members(batch: pa.RecordBatch) -> Members:
        columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in Members._fields[:-2]]
        points, odd = (b"".join(batch.column(c).to_pylist()) for c in Members._fields[-2:])
        return Members(*columns, np.frombuffer(points, np.uint32).reshape(-1, AXES), np.frombuffer(odd, np.uint64).reshape(-1, BITS // 64))

    def within(all_members: Members) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.concatenate(([True], all_members.cell[1:] != all_members.cell[:-1])))
        counts = np.diff(np.append(starts, len(all_members.cell)))
        a, b = (all_members.at(starts[counts == 2] + i) for i in (0, 1))
        common = np.minimum(a.point, b.point).sum(axis=1, dtype=np.int64)
        close = ((100 + percent) * common >= percent * (a.size + b.size)) & (a.group != b.group) & _few_differ(a, b, percent)
        found = [(a.node[close], b.node[close])]
        for start, count in zip(starts[counts > 2], counts[counts > 2]):
            found.append(_pairs_in_cell(all_members.at(slice(start, start + count)), percent))
        pairs = [pa.array(np.concatenate(side)) for side in zip(*found)]
        yield pa.RecordBatch.from_arrays(pairs, names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[Members] = []
        for batch in batches:
            new = members(batch)
            # The last cell may go on in the next batch.
            whole = int(np.searchsorted(new.cell, new.cell[-1]))
            if whole or (waiting and waiting[-1].cell[-1] != new.cell[0]):
                ready = [*waiting, new.at(slice(0, whole))]
                yield from within(Members(*[np.concatenate(c) for c in zip(*ready)]))
                waiting = []
            waiting.append(new.at(slice(whole, None)))
        if waiting:
            yield from within(Members(*[np.concatenate(c) for c in zip(*waiting)]))

    return run


def _verified(pairs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """The linked ones of some pairs; the text of ``a`` travels once for each pair, that of ``b`` once in all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, of_b = None, np.empty(0, dtype=np.uint64)
        for batch in batches:
            good = []
            for b, text_a, text_b in zip(batch.column("b").to_pylist(), batch.column("of_a"), batch.column("of_b")):
                # Rows come sorted by b or nearly so, and many pairs may share one.
                if b != last:
                    last, of_b = b, shingle_hashes(text_b.as_py(), words)
                of_a = shingle_hashes(text_a.as_py(), words)
                common = len(np.intersect1d(of_a, of_b, assume_unique=True))
                good.append((100 + percent) * common >= percent * (len(of_a) + len(of_b)))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    # Two sets may have asked for each other.
    once = pairs.groupBy(F.least("a", "b"), F.greatest("a", "b")).agg(F.max(F.struct("b", "a")).alias("pair"))
    pairs = stored(once.select("pair.a", "pair.b"), "jaccard-pairs")
    n_pairs = pairs.count()
    of_a, of_b = (sets.select(F.col("node").alias(side), F.col("text").alias(f"of_{side}")) for side in ("a", "b"))
    asked = of_a.join(checked_broadcast(pairs.sparkSession, pairs, n_pairs), "a")
    answering = of_b.join(checked_broadcast(pairs.sparkSession, pairs.select("b").distinct(), n_pairs), "b", "left_semi")
    return asked.join(answering, "b").mapInArrow(run, "a long, b long")


def _full_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The size, the point and the odd groups of each wanted set, and the text of one document that has it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, points, odd = [], [], []
            for text in batch.column("text"):
                hashes = shingle_hashes(text.as_py(), words)
                sizes.append(len(hashes))
                points.append(np.bincount((hashes & np.uint64(AXES - 1)).astype(np.int64), minlength=AXES).astype(np.uint32).tobytes())
                odd.append(odd_groups(hashes).tobytes())
            made = [pa.array(sizes, pa.int64()), pa.array(points, pa.binary()), pa.array(odd, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("text"), *made], names=["node", "text", "size", "point", "odd"])

    asked = wanted.select("node", F.col("id").alias("_id"), "text_hash")
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("text_hash"))
    found = docs.join(checked_broadcast(docs.sparkSession, asked), same).select("node", "text").dropDuplicates(["node"])
    return found.mapInArrow(run, "node long, text string, size long, point binary, odd binary")


def _with_best_connected(unsettled: DataFrame) -> DataFrame:
    """For each set, the pair with the set of another class that meets most others; one pair at most."""
    met = unsettled.groupBy("node", "group").agg(F.sum("members").alias("met"))
    known = unsettled.select("cell", "node", "group").join(met.drop("group"), "node")
    # The best of each class would do; the best two classes of a cell hold one that is not the set's own.
    by_class = known.groupBy("cell", "group").agg(F.max(F.struct("met", "node")).alias("best"))
    first = by_class.groupBy("cell").agg(F.max(F.struct("best", "group")).alias("first"))
    rest = by_class.join(first, "cell").where(F.col("group") != F.col("first.group"))
    second = rest.groupBy("cell", "first").agg(F.max("best").alias("second"))
    offered = known.join(second, "cell").select(
        F.col("node").alias("a"), F.when(F.col("group") == F.col("first.group"), F.col("second")).otherwise(F.col("first.best")).alias("best")
    )
    return offered.groupBy("a").agg(F.max("best").alias("best")).select("a", F.col("best.node").alias("b"))


def _searched(unsettled: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of different classes that may be near enough; two slices of a cell meet in one place."""
    n = F.ceil(F.col("members") / SLICE)
    rows = unsettled.withColumn("_mine", F.pmod(F.xxhash64("node"), n)).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), n - 1)))
    low, high = F.least("_mine", "_other"), F.greatest("_mine", "_other")
    place = F.when(F.col("members") <= SLICE, F.col("cell")).otherwise(F.xxhash64("cell", low, high))
    members = rows.select(place.alias("cell"), "node", "group", (F.col("_mine") == low).alias("asks"))
    with_points = members.join(sets.select("node", "size", "point", "odd"), "node").select(*Members._fields)
    return with_points.repartition("cell").sortWithinPartitions("cell").mapInArrow(_candidates(percent), "a long, b long").distinct()


def _unsettled(named: DataFrame) -> DataFrame:
    """The cells with sets of several classes, and how many sets each has; one cell of those with the same sets."""
    who = [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"_who{i}") for i in (0, 1)]
    counts = named.groupBy("cell").agg(F.min("group").alias("_low"), F.max("group").alias("_high"), F.count(F.lit(1)).alias("members"), *who)
    open_cells = counts.where("_low < _high").groupBy("members", "_who0", "_who1").agg(F.min("cell").alias("cell"))
    return named.join(open_cells.select("cell", "members"), "cell")


def set_links(shared: DataFrame, sets: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``node, component`` for the sets linked with others, from the cells they share."""
    links = shared.sparkSession.createDataFrame([], "a long, b long")
    groups = shared.sparkSession.createDataFrame([], "node long, component long")
    for turn in range(FIRST_ROUNDS + 1):
        named = shared.join(groups, "node", "left").select("cell", "node", F.coalesce("component", "node").alias("group"))
        unsettled = stored(_unsettled(named), "jaccard-unsettled")
        # Classes only grow, so a settled cell stays settled.
        shared = unsettled.select("cell", "node")
        pairs = _with_best_connected(unsettled) if turn < FIRST_ROUNDS else _searched(unsettled, sets, percent)
        links = stored(_verified(pairs, sets, words, percent).union(links), "jaccard-links")
        groups = connected_components(links)
    return groups


def jaccard_classes(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """One row per document: its key, ``n_shingles``, and ``component_id``, the smallest key of its class."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    marked = stored(shingle_sets(rows, words), "jaccard-sets")
    distinct = stored(
        marked.where("n_shingles > 0").groupBy("digest", "name").agg(F.min("row").alias("node"), F.min("id").alias("_first")),
        "jaccard-distinct",
    )
    listed = listed_sets(rows, words, percent).repartition("cell").sortWithinPartitions("cell", "name")
    company = listed.mapInArrow(_with_company, "cell long, name long")
    # Should two sets have one name, both are listed; whether they are linked is found by comparing them.
    shared = stored(company.join(distinct.select("name", "node"), "name").select("cell", "node"), "jaccard-cells")
    wanted = marked.select(F.col("row").alias("node"), "id", "text_hash").join(shared.select("node").distinct(), "node", "left_semi")
    sets = stored(_full_sets(rows, stored(wanted, "jaccard-wanted"), words), "jaccard-contents", "zstd")
    groups = set_links(shared, sets, words, percent)
    named = distinct.join(groups, "node", "left").select("digest", "_first", F.coalesce("component", "node").alias("group"))
    names = named.groupBy("group").agg(F.min("_first").alias("component_id"))
    by_set = named.join(names, "group").select("digest", "component_id")
    return marked.join(by_set, "digest", "left").select(
        F.col("id").alias(key), "n_shingles", F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )


def jaccard_classes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingles and class of every document."""
    return jaccard_classes(read_table(spark, tables_dir, "documents"))

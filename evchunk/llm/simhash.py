"""SimHash near-duplicates found through deletion-variant signatures.

A document's fingerprint has 64 bits; a bit is set if it is set in more than half
of the hashes of the document's word shingles.  Two documents are linked when their
fingerprints differ in at most three bits, and near-duplicates are the connected
components of those links.

Cut a fingerprint into two halves: when two differ in at most three bits, one of
their halves differs in at most one.  So every distinct fingerprint is listed under
each of its halves with one bit wiped out, 64 entries in all, and linked
fingerprints meet under an equal entry.  Each meeting is verified.

Copies share one fingerprint and cost nothing more.  A bucket never yields all its
pairs, only enough links to hold its members together.  A bucket of more than
``BUCKET_ROWS`` fingerprints is listed again by quarters of the other half in the
same way; there, all but 18 bits are fixed, so no bucket outgrows memory.

Defined results for odd input: a null text counts as empty; a text without words has
fingerprint zero and links like any other; fewer words than a shingle make one
shingle; null ids are judged, but never name a component unless all its ids are null;
rows with equal ids are separate rows; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evchunk.context import ship_package
from evchunk.llm.components import connected_components
from evchunk.llm.storage import stored
from evchunk.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BUCKET_ROWS = 4096
#: Shingle hashes whose bits are counted at once.
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text; only ASCII letters are folded and only ASCII white space splits words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[s:e], HASH_SEED) for s, e in zip(starts[: len(words) - last].tolist(), ends[last:].tolist())],
        dtype="<u8",
    )
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[i : i + COUNTED_AT_ONCE]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace the column ``text`` by ``fingerprint``, the SimHash as a signed 64-bit number."""
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c not in (text, "fingerprint")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(text)], dtype=np.uint64)
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(values.view(np.int64))], names=[*kept, "fingerprint"])

    schema = docs.select(*[f"`{c}`" for c in kept], F.lit(0).cast("long").alias("fingerprint")).schema
    return docs.select(*[f"`{c}`" for c in kept], f"`{text}`").mapInArrow(run, schema)


def one_bit_wiped(values: np.ndarray, bits: int) -> np.ndarray:
    """Per value, one number for each of its ``bits`` bits: the value without that bit, and which bit it was."""
    at = np.arange(bits, dtype=np.uint64)
    return (values[:, None] & ~(np.uint64(1) << at)) | (at << np.uint64(bits))


def _halves(values: np.ndarray, bits: int) -> list[np.ndarray]:
    half = np.uint64(bits // 2)
    return [values >> half, values & ((np.uint64(1) << half) - np.uint64(1))]


def _entries(values: np.ndarray, bits: int) -> np.ndarray:
    """Entries under which a value of ``bits`` bits is listed: both halves, one bit wiped, marked by half."""
    width = np.uint64(bits // 2 + 8)
    return np.concatenate(
        [one_bit_wiped(half, bits // 2) | (np.uint64(i) << width) for i, half in enumerate(_halves(values, bits))],
        axis=1,
    )


def _listed(entries: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    rows = [entries.reshape(-1).view(np.int64), np.repeat(values, entries.shape[1]).view(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(r) for r in rows], names=["entry", "fingerprint"])


def _list_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
        yield _listed(_entries(values, 64), values)


def _list_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the members of large buckets by the half that their common entry leaves free."""
    for batch in batches:
        entry = batch.column("a").to_numpy(zero_copy_only=False).view(np.uint64)
        values = batch.column("b").to_numpy(zero_copy_only=False).view(np.uint64)
        first_half, second_half = _halves(values, 64)
        free = np.where(entry >> np.uint64(40) == 0, second_half, first_half)
        # An entry takes 41 bits and a finer one 25; those 66 bits are folded into one number by a
        # multiplication, and a meeting by chance is sorted out by the verification.
        mixed = entry * np.uint64(0x9E3779B97F4A7C15)
        yield _listed(_entries(free, 32) ^ mixed[:, None], values)


def holding_links(values: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected within ``distance`` bits among distinct ``values``."""
    rest = values
    while len(rest):
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            value = waiting.pop()
            near = np.bitwise_count(rest ^ value) <= distance
            if near.any():
                found = rest[near]
                yield np.full(len(found), value), found
                waiting.extend(found)
                rest = rest[~near]


def _bucket_links(distance: int, most: int | None):
    """Links within the buckets of a partition sorted by entry; larger buckets pass through as they are.

    Rows out: ``a, b`` are linked fingerprints, or an entry and a fingerprint where ``large`` is true.
    """

    def rows(a: np.ndarray, b: np.ndarray, large: bool) -> pa.RecordBatch:
        columns = [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(np.full(len(a), large))]
        return pa.RecordBatch.from_arrays(columns, names=["a", "b", "large"])

    def within(entries: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.concatenate(([True], entries[1:] != entries[:-1])))
        sizes = np.diff(np.append(starts, len(entries)))
        pairs = starts[sizes == 2]
        close = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= distance]
        found = [(values[close], values[close + 1])]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            found.extend(holding_links(np.unique(values[start : start + size]), distance))
        yield rows(np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found]), False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = values = np.empty(0, dtype=np.uint64)
        passing = None
        for batch in batches:
            new = [batch.column(c).to_numpy(zero_copy_only=False).view(np.uint64) for c in ("entry", "fingerprint")]
            entries, values = np.concatenate((entries, new[0])), np.concatenate((values, new[1]))
            if passing is not None:
                more = entries == passing
                yield rows(entries[more], values[more], True)
                entries, values = entries[~more], values[~more]
            if not len(entries):
                continue
            # The last bucket may go on in the next batch.
            whole = int(np.argmax(entries == entries[-1]))
            if whole:
                yield from within(entries[:whole], values[:whole])
                entries, values = entries[whole:], values[whole:]
            if most is not None and len(entries) > most:
                passing = entries[0]
                yield rows(entries, values, True)
                entries = values = np.empty(0, dtype=np.uint64)
        if len(entries):
            yield from within(entries, values)

    return run


def fingerprint_links(fingerprints: DataFrame, distance: int = MAX_DISTANCE, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``distance`` bits, directly or through others."""
    if not 0 <= distance <= 3:
        raise ValueError("two halves find fingerprints that differ in at most three bits")
    ship_package(fingerprints.sparkSession)
    listing, linking = "entry long, fingerprint long", "a long, b long, large boolean"

    def linked(listed: DataFrame, most: int | None) -> DataFrame:
        return listed.repartition("entry").sortWithinPartitions("entry").mapInArrow(_bucket_links(distance, most), linking)

    first = stored(linked(fingerprints.mapInArrow(_list_fingerprints, listing), bucket_rows), "simhash-links")
    finer = linked(first.where("large").select("a", "b").mapInArrow(_list_again, listing), None)
    return first.where("not large").union(finer).select("a", "b").distinct()


def fingerprint_groups(fingerprints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``fingerprint, group`` for distinct fingerprints; a group is named by one of its fingerprints."""
    groups = connected_components(fingerprint_links(fingerprints, distance))
    named = fingerprints.join(groups, F.col("fingerprint") == F.col("node"), "left")
    return named.select("fingerprint", F.coalesce("component", "fingerprint").alias("group"))


def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per document: its key, ``fingerprint`` and ``component_id``, the smallest key of its group."""
    marked = stored(with_fingerprints(docs.select(key, text), text, shingle_words), "simhash-fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min(key).alias("_first"))
    named = stored(
        distinct.join(fingerprint_groups(distinct.select("fingerprint"), distance), "fingerprint"), "simhash-groups"
    )
    names = named.groupBy("group").agg(F.min("_first").alias("component_id"))
    by_fingerprint = named.join(names, "group").select("fingerprint", "component_id")
    return marked.join(by_fingerprint, "fingerprint").select(key, "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, the one with the smallest key; columns unchanged.

    Rows are told apart by key and text; of rows equal in both, one stays.
    """
    copy = F.xxhash64(F.col(text))
    rows = docs.select(F.col(key).alias("_key"), copy.alias("_copy"), F.col(text).alias("text"))
    marked = stored(with_fingerprints(rows), "simhash-fingerprints")
    # Copies share a fingerprint, so the smallest row of each is found before anything is joined.
    smallest = F.min(F.struct(F.col("_key").isNull().alias("missing"), "_key", "_copy"))
    distinct = stored(marked.groupBy("fingerprint").agg(smallest.alias("first")), "simhash-distinct")
    groups = fingerprint_groups(distinct.select("fingerprint"))
    of_group = distinct.join(groups, "fingerprint").groupBy("group").agg(F.min("first").alias("first"))
    first = stored(of_group.select("first._key", "first._copy"), "simhash-kept")
    kept = docs.join(first, F.col(key).eqNullSafe(F.col("_key")) & (copy == F.col("_copy")), "left_semi")
    has_equal_rows = marked.groupBy("_key", "_copy").count().where("count > 1")
    return kept if has_equal_rows.isEmpty() else kept.dropDuplicates([key, text])


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

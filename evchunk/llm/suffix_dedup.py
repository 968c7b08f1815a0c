"""Removes every passage that also stands somewhere else, to the byte.

A byte goes if it lies in a string of 200 bytes that starts at another place too, in the
same document or in any other.  Equal strings are found by their hashes: these fall into
buckets, and a task sorts one bucket at a time, which brings equal ones together.  Suffixes are
neither ranked nor put in the order of their text, since only equality decides what goes.

A difference cover keeps the buckets small.  It is a set of positions modulo a period such
that any two suffixes have a covered position at one common distance below the period.  The
strings of 68 bytes at covered positions, about one in eleven, are compared first.  Two suffixes
that share 200 bytes have equal samples at that common distance, so only suffixes near a
repeated sample can be repeated, and only they are compared at their full 200 bytes.

Copies of a long passage have the same strings, so one block can send them for all.  Places
chosen by the eight bytes that stand there fall on the same bytes of every copy.  Longer strings
from those places are compared first: where an earlier block has the same one, the strings inside
it are known to be repeated and need not be sent again.  The first block that holds a string
always sends it.

Texts are packed into compressed blocks of a few megabytes, written once.  A block sends
each of its distinct strings once, as a hash, and gets one bit back for each.  A passage
repeated a million times therefore never gathers in one place more than once per block.
Samples are compared by 32 bits and their bucket, which can only let through too much; long
passages and full strings by 64 bits and their bucket.

Defined results for odd input: a null text counts as empty; texts under 200 bytes lose
nothing; all copies of a repeated passage go, the first included; null and repeated ids
are separate rows; an empty table gives an empty result; other columns are kept, those named
like an output replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evchunk.context import ship_package
from evchunk.llm.storage import stored
from evchunk.sources.tables import read_table

MATCH_BYTES = 200
#: A perfect difference set: every distance modulo the period is a difference of two members.
COVER_PERIOD = 133
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)

#: Length of the passages compared from places chosen by content, one place in 64.
PASSAGE_BYTES = 450
PLACE_BITS = 6

BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
MIN_BUCKETS = 32
#: Positions hashed at once.
SLICE = 1 << 19

BLOCK_SCHEMA = "block long, n_bytes long, payload binary"
KEYS_SCHEMA = "block long, width int, bucket int, keys binary"
BITS_SCHEMA = "block long, width int, bucket int, elsewhere binary, earlier binary"


class WindowHash:
    """Hashes of all strings of one length in a text, from running sums of a polynomial."""

    def __init__(self, seed: int):
        random = np.random.default_rng(seed)
        self._letters = random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        base = int(random.integers(1 << 40, 1 << 62)) * 8 + 5
        size = SLICE + 4 * MATCH_BYTES
        self._powers = self._table(base, size)
        self._inverse = self._table(pow(base, -1, 1 << 64), size)

    @staticmethod
    def _table(base: int, size: int) -> np.ndarray:
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    def at(self, data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash of the ``length`` bytes from each of the ascending ``starts``."""
        found = []
        for low in range(0, len(data), SLICE):
            first, last = np.searchsorted(starts, (low, low + SLICE))
            if first < last:
                part = self._letters[data[low : low + SLICE + length]]
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part * self._powers[: len(part)], dtype=np.uint64)))
                at = starts[first:last] - low
                found.append((sums[at + length] - sums[at]) * self._inverse[at])
        return _stirred(np.concatenate(found)) if found else np.empty(0, np.uint64)


def _stirred(h: np.ndarray) -> np.ndarray:
    """Spread what tells hashes apart over all their bits."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h = (h ^ (h >> np.uint64(33))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


_HASHES: list[WindowHash] = []


def _hashes() -> list[WindowHash]:
    if not _HASHES:
        _HASHES.extend(WindowHash(seed) for seed in (1, 2))
    return _HASHES


class BucketedKeys:
    """The distinct keys of a block by bucket, and which of its places have which key."""

    def __init__(self, buckets: np.ndarray, keys: np.ndarray):
        order = np.lexsort((keys, buckets))
        b, k = buckets[order], keys[order]
        new = np.ones(len(k), dtype=bool)
        new[1:] = (k[1:] != k[:-1]) | (b[1:] != b[:-1])
        self._distinct_of = np.empty(len(k), dtype=np.int64)
        self._distinct_of[order] = np.cumsum(new) - 1
        self.keys = k[new]
        self.twice_here = np.diff(np.append(np.flatnonzero(new), len(k))) > 1
        names, starts = np.unique(b[new], return_index=True)
        self.parts = {int(n): slice(s, e) for n, s, e in zip(names, starts, np.append(starts[1:], len(self.keys)))}

    def _flags(self, found: list[dict] | None, name: str) -> np.ndarray:
        flags = np.zeros(len(self.keys), dtype=bool)
        for row in found or ():
            if row["width"] == self.keys.itemsize:
                part = self.parts[row["bucket"]]
                flags[part] = np.unpackbits(np.frombuffer(row[name], np.uint8), count=part.stop - part.start)
        return flags

    def repeated(self, found: list[dict] | None) -> np.ndarray:
        """Per place, whether its key stands twice in this block or, by ``found``, in another one too."""
        return (self._flags(found, "elsewhere") | self.twice_here)[self._distinct_of]

    def in_earlier_block(self, found: list[dict] | None) -> np.ndarray:
        """Per place, whether a block of lower number has its key."""
        return self._flags(found, "earlier")[self._distinct_of]


class Buckets(NamedTuple):
    """How many buckets each kind of key is dealt to."""

    samples: int
    passages: int
    suffixes: int

    @classmethod
    def for_bytes(cls, total: int) -> Buckets:
        sizes = (4 * total * len(COVER) // COVER_PERIOD, 8 * total >> PLACE_BITS, 8 * total)
        return cls(*(MIN_BUCKETS + size // BUCKET_BYTES for size in sizes))


class TextBlock:
    """The texts of one block and their suffixes."""

    def __init__(self, payload: bytes, text: str):
        self.batch = pa.ipc.open_stream(payload).read_next_batch()
        self.texts = [np.frombuffer((t or "").encode(), np.uint8) for t in self.batch.column(text).to_pylist()]

    def samples(self, buckets: int) -> tuple[list[np.ndarray], BucketedKeys]:
        """Covered positions per text, and the keys of the strings there."""
        length = MATCH_BYTES - COVER_PERIOD + 1
        cover = np.array(COVER)
        places, hashes = [], [np.empty(0, np.uint64)]
        for data in self.texts:
            count = max(0, len(data) - length + 1) if len(data) >= MATCH_BYTES else 0
            at = (np.arange(0, count, COVER_PERIOD)[:, None] + cover).reshape(-1)
            places.append(at[at < count])
            hashes.append(_hashes()[0].at(data, places[-1], length))
        h = np.concatenate(hashes)
        return places, BucketedKeys((h >> np.uint64(32)) % np.uint64(buckets), h.astype(np.uint32))

    def passages(self, buckets: int) -> tuple[list[np.ndarray], BucketedKeys]:
        """Places chosen by content, per text, and the keys of the long strings from there."""
        places = []
        for data in self.texts:
            count = max(0, len(data) - PASSAGE_BYTES + 1)
            grams = np.ndarray(count, np.dtype("<u8"), data, strides=(1,)) if count else np.empty(0, np.uint64)
            places.append(np.flatnonzero(_chosen(grams)))
        return places, self._exact_keys(places, PASSAGE_BYTES, buckets)

    def suffixes(self, found: list[dict] | None, buckets: Buckets) -> tuple[list[np.ndarray], list[np.ndarray], BucketedKeys]:
        """What is left to compare once samples and passages were compared.

        Per text: whether the string from each byte is known to be repeated, and the starts of those
        to send.  Then the keys of the latter.
        """
        sample_places, samples = self.samples(buckets.samples)
        passage_places, passages = self.passages(buckets.passages)
        tied, repeated, earlier = samples.repeated(found), passages.repeated(found), passages.in_earlier_block(found)
        known, sent, s, p = [], [], 0, 0
        for data, near, long in zip(self.texts, sample_places, passage_places):
            count = max(0, len(data) - MATCH_BYTES + 1)
            of_text = near[tied[s : s + len(near)]]
            candidates = _covered(np.maximum(of_text - COVER_PERIOD + 1, 0), of_text + 1, count)
            inside = [
                _covered(at, at + PASSAGE_BYTES - MATCH_BYTES + 1, count)
                for at in (long[flags[p : p + len(long)]] for flags in (repeated, earlier))
            ]
            known.append(inside[0])
            sent.append(np.flatnonzero(candidates & ~inside[1]))
            s, p = s + len(near), p + len(long)
        return known, sent, self._exact_keys(sent, MATCH_BYTES, buckets.suffixes)

    def _exact_keys(self, places: list[np.ndarray], length: int, buckets: int) -> BucketedKeys:
        a, b = (
            np.concatenate([np.empty(0, np.uint64), *(h.at(data, at, length) for data, at in zip(self.texts, places))])
            for h in _hashes()
        )
        return BucketedKeys((a >> np.uint64(20)) % np.uint64(buckets), a ^ _stirred(b))


def _chosen(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - PLACE_BITS) == 0


def _covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Per position below ``size``, whether it lies in any of the ranges."""
    steps = np.bincount(np.minimum(starts, size), minlength=size + 1) - np.bincount(np.minimum(ends, size), minlength=size + 1)
    return np.cumsum(steps[:-1]) > 0


def _packed(docs: DataFrame, text: str) -> DataFrame:
    """The rows of ``docs`` in blocks of up to ``BLOCK_BYTES`` of text, or one longer text."""

    def payload(batch: pa.RecordBatch) -> bytes:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 7))) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
            start = 0
            while start < batch.num_rows:
                fits = int(np.searchsorted(np.cumsum(sizes[start:], dtype=np.int64), BLOCK_BYTES, side="right"))
                rows = max(1, fits)
                block = [[number], [int(sizes[start : start + rows].sum())], [payload(batch.slice(start, rows))]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(block, (pa.int64(), pa.int64(), pa.binary()))],
                    names=["block", "n_bytes", "payload"],
                )
                number, start = number + 1, start + rows

    return stored(docs.mapInArrow(run, BLOCK_SCHEMA), "text-blocks")


def _key_rows(block: int, keys: BucketedKeys) -> pa.RecordBatch:
    n = len(keys.parts)
    rows = [[block] * n, [keys.keys.itemsize] * n, list(keys.parts), [keys.keys[part].tobytes() for part in keys.parts.values()]]
    types = (pa.int64(), pa.int32(), pa.int32(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows, types)], names=["block", "width", "bucket", "keys"])


def _found_in_other_blocks(keys: DataFrame) -> DataFrame:
    """Sort one bucket at a time and tell each block, bit by bit, which of its keys another or an earlier block has too.

    Rows out: ``block`` and ``found``, the bits by width and bucket.  A block's keys in a bucket are distinct.
    """

    def sort_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("block")
        kind = np.dtype(f"u{bucket.column('width')[0].as_py()}")
        parts = [np.frombuffer(k.as_buffer(), kind) for k in bucket.column("keys")]
        together = np.concatenate(parts)
        order = np.argsort(together, kind="stable")
        ranked = together[order]
        tie = ranked[1:] == ranked[:-1]
        earlier = np.zeros(len(ranked), dtype=bool)
        earlier[order[1:][tie]] = True
        elsewhere = earlier.copy()
        elsewhere[order[:-1][tie]] = True
        ends = np.cumsum([len(p) for p in parts])
        bits = [
            pa.array([np.packbits(flags[e - len(p) : e]).tobytes() for p, e in zip(parts, ends)], pa.binary())
            for flags in (elsewhere, earlier)
        ]
        columns = [bucket.column(c) for c in ("block", "width", "bucket")]
        return pa.table([*columns, *bits], ["block", "width", "bucket", "elsewhere", "earlier"])

    return (
        keys.groupBy("width", "bucket")
        .applyInArrow(sort_bucket, BITS_SCHEMA)
        .groupBy("block")
        .agg(F.collect_list(F.struct("width", "bucket", "elsewhere", "earlier")).alias("found"))
    )


def without_repeats(docs: DataFrame, text: str = "text", as_bytes: bool = False) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and ``n_bytes, n_removed, n_spans``.

    With ``as_bytes``, ``text`` is the exact remaining bytes.  Otherwise it is a string, in which a
    character that lost only some of its bytes is left out.
    """
    ship_package(docs.sparkSession)
    counts = ("n_bytes", "n_removed", "n_spans")
    docs = docs.drop(*[c for c in counts if c != text]).withColumn(text, F.col(text).cast("string"))
    blocks = _packed(docs, text)
    buckets = Buckets.for_bytes(blocks.agg(F.sum("n_bytes")).first()[0] or 0)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, payload in _rows(batches, "block", "payload"):
            texts = TextBlock(payload, text)
            yield _key_rows(block, texts.samples(buckets.samples)[1])
            yield _key_rows(block, texts.passages(buckets.passages)[1])

    def suffix_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, payload, found in _rows(batches, "block", "payload", "found"):
            yield _key_rows(block, TextBlock(payload, text).suffixes(found, buckets)[2])

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for payload, found, found_suffixes in _rows(batches, "payload", "found", "found_suffixes"):
            texts = TextBlock(payload, text)
            known, sent, suffixes = texts.suffixes(found, buckets)
            repeated, at = suffixes.repeated(found_suffixes), 0
            remaining, numbers = [], []
            for data, starts, places in zip(texts.texts, known, sent):
                starts[places[repeated[at : at + len(places)]]] = True
                at += len(places)
                starts = np.flatnonzero(starts)
                gone = np.flatnonzero(_covered(starts, starts + MATCH_BYTES, len(data)))
                left = np.delete(data, gone).tobytes()
                remaining.append(left if as_bytes else left.decode(errors="ignore"))
                numbers.append((len(data), len(gone), int(np.count_nonzero(np.diff(gone) > 1)) + bool(len(gone))))
            others = [texts.batch.column(c) for c in others_kept]
            new = [pa.array(remaining, pa.binary() if as_bytes else pa.string())]
            new += [pa.array([n[i] for n in numbers], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([*others, *new], names=[*others_kept, text, *counts])

    others_kept = [c for c in docs.columns if c != text]
    tied = stored(_found_in_other_blocks(blocks.mapInArrow(sample_keys, KEYS_SCHEMA)), "tied-samples")
    suffixes = blocks.join(tied, "block", "left").mapInArrow(suffix_keys, KEYS_SCHEMA)
    repeated = stored(_found_in_other_blocks(suffixes), "repeated-strings").withColumnRenamed("found", "found_suffixes")
    both = tied.join(repeated, "block", "left")
    schema = docs.select(
        *[f"`{c}`" for c in others_kept],
        F.lit("").cast("binary" if as_bytes else "string").alias(text),
        *[F.lit(0).cast("long").alias(c) for c in counts],
    ).schema
    return blocks.join(both, "block", "left").mapInArrow(kept, schema)


def _rows(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(batch.column(c)[i].as_py() for c in columns)


def documents_without_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, columns unchanged."""
    return without_repeats(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text), text).select(
        *[F.col(text).alias(text) if c == text else F.col(f"row.`{c}`") for c in docs.columns]
    )


def repeated_passages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is removed from every document, and the digest of what remains."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    left = without_repeats(docs, as_bytes=True)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))

"""Phrases whose words stand together far more often than chance, mined from whole texts.

Words become numbers, ranked by frequency within their language, so that the pairs of
common words crowd into a few square tiles of the table of all pairs.  A crowded tile is
counted by direct address, one cell for each pair; the pairs of all other tiles are sorted
and counted in runs.  Frequent pairs are ranked in turn and take the place of words: a pair
and the word after it are again a pair, which makes phrases of three words, and so on.
Pairs are ranked within each chunk of text, by their counts in all texts, since outside the
chunk the ranks of its words name a phrase.

The texts of a language are cut into chunks of about ``CHUNK_BYTES``.  A chunk is kept as numbers into its own
list of words or phrases, so only these lists, not every occurrence, are shuffled to learn
the ranks, and no vocabulary is ever held in one place.

Defined results for odd input: a null text counts as empty; a null language is called
``und``; repeated rows count as often as they occur; a text longer than a chunk makes one of
its own; an empty table gives an empty result; extra columns are not read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evchunk.context import ship_package
from evchunk.llm.storage import stored
from evchunk.sources.tables import read_table

MAX_WORDS = 3
MIN_COUNT = 10
MAX_PHRASES = 2000
#: A phrase goes if a longer one around it has at least this share of its occurrences.
CONTAINED_PERCENT = 50
NO_LANGUAGE = "und"

CHUNK_BYTES = 8 << 20
#: A task holds at most this many chunks' worth of texts while each language fills a chunk of its own.
HELD_CHUNKS = 4
#: Tiles of 1024 by 1024 pairs; one is crowded if it holds a sixteenth as many pairs as cells.
TILE_BITS = 10
CROWDED = 1 << (2 * TILE_BITS - 4)
#: Tiles beyond this many in either direction are never crowded.
TILES = 256

#: Ends a piece of text; the byte occurs in no UTF-8 text.
BREAK = b"\xff"
FOLDED = bytes.maketrans(bytes(range(65, 91)) + b".,;:!?\r\x0b\x0c\t", bytes(range(97, 123)) + b"\n" * 9 + b" ")
NOTHING = -1

WORD_CHUNKS = "chunk long, lang string, places binary, words array<string>, counts array<long>"
#: A chunk of pairs is one row with ``places`` and ``words``, and one row for each distinct pair, with the ranks of its words.
#: Flat rows are written and read a few thousand at a time; a list of all pairs of a chunk would have to be held whole.
PAIR_CHUNKS = "chunk long, lang string, places binary, words binary, local int, counts long"
PAIR_ROWS = 1 << 16


class Pairs(NamedTuple):
    """Distinct pairs, how often each occurs, and for every occurrence which pair it is."""

    heads: np.ndarray
    tails: np.ndarray
    counts: np.ndarray
    which: np.ndarray


def count_pairs(heads: np.ndarray, tails: np.ndarray, crowded_from: int = CROWDED) -> Pairs:
    """Count pairs of ranks tile by tile."""
    side = 1 << TILE_BITS
    far = (heads >= side * TILES) | (tails >= side * TILES)
    tile = np.where(far, 0, (heads >> TILE_BITS) * TILES + (tails >> TILE_BITS)).astype(np.uint16)
    crowded = np.bincount(tile[~far], minlength=TILES * TILES) >= crowded_from
    dense = crowded[tile] & ~far
    which = np.empty(len(heads), dtype=np.int32)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    n = 0
    by_tile = np.flatnonzero(dense)
    by_tile = by_tile[np.argsort(tile[by_tile], kind="stable")]
    for at in np.split(by_tile, np.flatnonzero(np.diff(tile[by_tile])) + 1) if len(by_tile) else ():
        cell = (heads[at] & (side - 1)) * side + (tails[at] & (side - 1))
        counts = np.bincount(cell, minlength=side * side)
        used = np.flatnonzero(counts)
        number = np.empty(side * side, dtype=np.int32)
        number[used] = np.arange(n, n + len(used))
        which[at] = number[cell]
        top, left = (int(ranks[at[0]]) & -side for ranks in (heads, tails))
        found.append((top + used // side, left + used % side, counts[used]))
        n += len(used)
    rest = np.flatnonzero(~dense)
    if len(rest):
        width = int(tails[rest].max()) + 1
        keys, inverse, counts = np.unique(heads[rest] * width + tails[rest], return_inverse=True, return_counts=True)
        which[rest] = inverse + n
        found.append((keys // width, keys % width, counts))
    if not found:
        return Pairs(*[np.empty(0, dtype=np.int64)] * 4)
    return Pairs(*[np.concatenate(part) for part in zip(*found)], which)


def _array(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.array([values], pa.list_(kind))


def _packed(ranks: np.ndarray) -> bytes:
    """Ranks as 32-bit numbers, or as 64-bit ones where they need it."""
    return ranks.astype(np.int32 if ranks.max(initial=0) < 1 << 31 else np.int64).tobytes()


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(packed, dtype=np.int64 if len(packed) == 8 * n else np.int32)


def _word_chunk(chunk: int, lang: str, texts: list[bytes]) -> pa.RecordBatch:
    """Number the words of some texts; pieces end at punctuation, line ends and ends of texts."""
    plain = b"\n".join(texts).translate(FOLDED).replace(b"\n", b" " + BREAK + b" ")
    coded = pa.array(plain.split(), pa.binary()).dictionary_encode()
    words = coded.dictionary.to_pylist()
    places = coded.indices.to_numpy(zero_copy_only=False).astype(np.int32)
    counts = np.bincount(places, minlength=len(words))
    if BREAK in words:
        ends = words.index(BREAK)
        places = np.where(places == ends, NOTHING, places - (places > ends)).astype(np.int32)
        words.pop(ends)
        counts = np.delete(counts, ends)
    columns = [pa.array([chunk]), pa.array([lang]), pa.array([places.tobytes()]),
               pa.array([[w.decode() for w in words]], pa.list_(pa.string())), _array(counts, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["chunk", "lang", "places", "words", "counts"])


def _word_chunks(chunk_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        held: Counter[str] = Counter()
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                data = text.as_py().encode()
                waiting.setdefault(lang, []).append(data)
                held[lang] += len(data)
                if held[lang] < chunk_bytes and held.total() >= HELD_CHUNKS * chunk_bytes:
                    lang = max(held, key=held.get)
                elif held[lang] < chunk_bytes:
                    continue
                held.pop(lang)
                yield _word_chunk(chunk, lang, waiting.pop(lang))
                chunk += 1
        for name, texts in waiting.items():
            yield _word_chunk(chunk, name, texts)
            chunk += 1

    return run


def ranked(counted: DataFrame, *names: str) -> DataFrame:
    """Add ``rank``, from 0 by falling ``count`` within each language; rows are numbered where they are.

    The rows are stored first, as dealing them out by range reads them twice.
    """
    order = [F.col("lang"), F.col("count").desc(), *names]
    sorted_rows = stored(counted, "phrase-counts").repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = stored(sorted_rows.withColumn("_at", F.monotonically_increasing_id()), "phrase-units")
    part = F.shiftright("_at", 33)
    parts = numbered.groupBy("lang", part.alias("_part")).agg(F.min("_at").alias("_from"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("lang").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    rank = F.col("_at") - F.col("_from") + F.col("_start")
    return numbered.withColumn("_part", part).join(starts, ["lang", "_part"]).select(*counted.columns, rank.alias("rank"))


def _word_ranks(length: int) -> list[str]:
    """Columns with the ranks of the words of a phrase."""
    return [f"rank{i}" for i in range(length)]


def _by_falling_count(counts: np.ndarray) -> np.ndarray:
    """The rank of each count, from 0 for the largest."""
    rank = np.empty(len(counts), dtype=np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    return rank


def _next_pairs(length: int, last: bool, crowded_from: int):
    """Count, in one chunk, the frequent phrases of ``length`` words with the word after each.

    ``length`` 1 takes chunks of words and their ranks, a greater one the counts of the phrases.  A longer phrase is only
    counted where both phrases of ``length`` words in it are frequent, as it is never more frequent than they are.
    """
    names = _word_ranks(length + 1)
    schema = pa.schema([("chunk", pa.int64()), ("lang", pa.string()), ("places", pa.binary()), ("words", pa.binary()),
                        ("local", pa.int32()), *[(c, pa.int64()) for c in ("counts", *names)]])

    def rows(n: int, chunks: pa.Table, **columns: pa.Array) -> pa.Table:
        """``n`` rows of a chunk; columns that are not given are null."""
        columns |= {c: pa.repeat(chunks.column(c)[0], n) for c in ("chunk", "lang")}
        return pa.table([columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)

    def run(key: tuple, chunks: pa.Table, frequent: pa.Table) -> pa.Table:
        if not chunks.num_rows:
            return schema.empty_table()
        places = np.frombuffer(chunks.column("places")[0].as_py(), dtype=np.int32)
        local = frequent.column("local").to_numpy()
        rank = frequent.column("rank").to_numpy() if length == 1 else _by_falling_count(frequent.column("count").to_numpy())
        # The last entry stands for NOTHING.
        rank_of = np.full(max(int(places.max(initial=0)), int(local.max(initial=0))) + 2, NOTHING, dtype=np.int64)
        rank_of[local] = rank
        phrase = rank_of[places]
        words = phrase if length == 1 else _unpacked(chunks.column("words")[0].as_py(), len(places))
        both = np.flatnonzero((phrase[:-1] >= 0) & (phrase[1:] >= 0))
        pairs = count_pairs(phrase[both], words[both + length].astype(np.int64), crowded_from)
        n = len(pairs.heads)
        one_place = np.empty(n, dtype=np.int64)
        one_place[pairs.which] = both
        word_ranks = {name: pa.array(words[one_place + i].astype(np.int64)) for i, name in enumerate(names)}
        found = rows(n, chunks, local=pa.array(np.arange(n, dtype=np.int32)), counts=pa.array(pairs.counts), **word_ranks)
        parts = found.to_batches(max_chunksize=PAIR_ROWS)
        if not last:
            longer = np.full(len(words), NOTHING, dtype=np.int32)
            longer[both] = pairs.which
            kept = {"places": longer.tobytes(), "words": _packed(words)}
            parts += rows(1, chunks, **{c: pa.array([x], pa.binary()) for c, x in kept.items()}).to_batches()
        return pa.Table.from_batches(parts, schema)

    return run


def _listed_words(chunks: DataFrame) -> DataFrame:
    """One row for each entry of the chunks' own word lists, ``local`` being its number there."""
    entries = F.posexplode(F.arrays_zip("words", "counts")).alias("local", "_entry")
    return chunks.select("chunk", "lang", entries).select("chunk", "lang", "local", "_entry.*")


def _frequent_entries(listed: DataFrame, least: int, *names: str) -> DataFrame:
    """The chunks' entries found ``least`` times in all chunks, with that ``count``; ``first`` marks one row of each.

    An entry has one row for each chunk that holds it, so that every chunk learns which of its own are frequent.
    """
    everywhere = Window.partitionBy("lang", *names)
    counted = listed.withColumn("count", F.sum("counts").over(everywhere)).withColumn("_least", F.min("chunk").over(everywhere))
    frequent = counted.where(F.col("count") >= least).withColumn("first", F.col("chunk") == F.col("_least"))
    return stored(frequent.drop("counts", "_least"), "phrase-entries", "zstd")


def frequent_phrases(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    least: int = MIN_COUNT,
    chunk_bytes: int = CHUNK_BYTES,
    crowded_from: int = CROWDED,
) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``max_words`` words found ``least`` times: ``lang, phrase, n_words, count``; and words per language."""
    ship_package(docs.sparkSession)
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    chunks = stored(texts.mapInArrow(_word_chunks(chunk_bytes), WORD_CHUNKS), "phrase-words", "zstd")
    listed = _listed_words(chunks)
    chunks = chunks.select("chunk", "lang", "places")
    sizes = listed.groupBy("lang").agg(F.sum("counts").alias("n"))
    entries = _frequent_entries(listed, least, "words")
    units = ranked(entries.where("first").select("lang", "words", "count"), "words")
    words = units.select("lang", F.col("rank").alias("rank0"), F.col("words").alias("phrase"), "count")
    phrases, found = words, [words.withColumn("n_words", F.lit(1))]
    frequent = entries.join(units.drop("count"), ["lang", "words"]).select(F.col("chunk").alias("of_chunk"), "local", "rank")
    for length in range(1, max_words):
        last = length + 1 == max_words
        names = _word_ranks(length + 1)
        pair_up = _next_pairs(length, last, crowded_from)
        schema = ", ".join([PAIR_CHUNKS, *[f"{name} long" for name in names]])
        counted = stored(
            chunks.groupBy("chunk").cogroup(frequent.groupBy("of_chunk")).applyInArrow(pair_up, schema), "phrase-pairs", "zstd"
        )
        chunks = counted.where(F.col("places").isNotNull()).select("chunk", "lang", "places", "words")
        listed = counted.where(F.col("local").isNotNull()).select("chunk", "lang", "local", *names, "counts")
        if last:
            # Without a combine in each task, which would hold nearly as many entries as it gets.
            totals = listed.repartition("lang", *names).groupBy("lang", *names).agg(F.sum("counts").alias("count"))
            units = totals.where(F.col("count") >= least)
        else:
            entries = _frequent_entries(listed, least, *names)
            units = entries.where("first").select("lang", *names, "count")
            frequent = entries.select(F.col("chunk").alias("of_chunk"), "local", "count")
        heads = phrases.select("lang", *names[:-1], F.col("phrase").alias("_head"))
        tails = words.select("lang", F.col("rank0").alias(names[-1]), F.col("phrase").alias("_tail"))
        phrases = stored(
            units.join(heads, ["lang", *names[:-1]]).join(tails, ["lang", names[-1]])
            .select("lang", "count", *([] if last else names), F.concat_ws(" ", "_head", "_tail").alias("phrase")),
            "phrases",
        )
        found.append(phrases.withColumn("n_words", F.lit(length + 1)))
    everything = [f.select("lang", "phrase", "n_words", "count") for f in found]
    return reduce(DataFrame.union, everything), sizes


def _part(first: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def _score(together: str, left: str, right: str) -> Column:
    """``floor(1000000 * together^2 / (left * right))`` in whole numbers of up to 38 digits."""
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in (together, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)


def collocations(
    docs: DataFrame, max_words: int = MAX_WORDS, least: int = MIN_COUNT, most: int = MAX_PHRASES, **counting: int
) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut that scores lowest, and
    ``n`` all words of the language.  ``counting`` is passed on to :func:`frequent_phrases`.  A phrase that mostly occurs inside a longer one is left out.
    """
    phrases, sizes = frequent_phrases(docs, max_words, least, **counting)
    counts = phrases.select("lang", "phrase", "count")
    candidates = phrases.where("n_words > 1").select("lang", "phrase", "n_words", F.col("count").alias("a"))
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    parts = cuts.withColumn("_l", _part(1, F.col("k"))).withColumn("_r", _part(F.col("k") + 1, F.col("n_words") - F.col("k")))
    for side in ("l", "r"):
        parts = parts.join(counts.select("lang", F.col("phrase").alias(f"_{side}"), F.col("count").alias(side)), ["lang", f"_{side}"])
    lowest = F.min(F.struct(_score("a", "l", "r").alias("score"), "k", "l", "r")).alias("cut")
    scored = parts.groupBy("lang", "phrase", "a").agg(lowest)
    inner = candidates.where("n_words > 2").withColumn("_length", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)))
    inner = inner.withColumn("_first", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("_length") + 1)))
    around = inner.groupBy("lang", _part(F.col("_first"), F.col("_length")).alias("phrase")).agg(F.max("a").alias("_around"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("_around").isNull() | (100 * F.col("_around") < CONTAINED_PERCENT * F.col("a"))
    )
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    top = kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
    return top.join(sizes, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score"))


def collocations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of two and three words in each language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))

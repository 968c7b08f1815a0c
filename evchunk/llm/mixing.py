"""Mixing sources to target weights with hash thresholds.

Every source gets a target number of words: a share of the whole budget by its
weight, but never more than a given number of passes over the source; what a
capped source leaves is shared out among the others by weight.

A target is met by taking each document a whole number of times.  All documents
of a source get the full passes, and those whose hash lies below the source's
threshold get one more.  Thresholds come from histograms: words are summed by
source and hash bucket, a running sum finds the bucket in which the target is
reached, and only the documents of that bucket are split again by finer bits of
the hash.  Nothing is sorted but the histograms, and a larger budget always takes
a superset of what a smaller one takes.

Defined results for odd input: a null or empty text has size 0 and is taken like
its neighbours in hash order, but not from a source that has no words at all; a null source is a source of its own, last in order;
rows with equal ids share a hash and are taken or left together; an empty table
gives an empty result; extra columns are kept by ``mixed_documents``, which adds none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evchunk.llm.storage import stored
from evchunk.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"

#: Weights of the sources in code point order, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: The budget as a multiple of all words, and the most passes over any source.
BUDGET = 1.5
MAX_PASSES = 2
#: The hash is read this many bits at a time, this many times.
BUCKET_BITS = 12
LEVELS = 3


def word_count(text: str | Column) -> Column:
    column = F.col(text) if isinstance(text, str) else text
    return F.regexp_count(F.coalesce(column.cast("string"), F.lit("")), F.lit(WORD)).cast("long")


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    budget: float = BUDGET,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """One row per source: ``source, source_size, target`` from rows of ``source, size``.

    Sources reach their cap in order of cap per weight.  With the sources in that
    order, the level up to which all are capped follows from running sums, and the
    rest share what is left by weight.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = by_source.withColumn("_rank", F.row_number().over(in_order) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    weighted = ranked.withColumn("_weight", weight).withColumn("_cap", max_passes * F.col("source_size").cast("double"))
    by_ratio = Window.orderBy(F.col("_cap") / F.col("_weight"), "_rank")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy(F.lit(0))
    level = (
        budget * F.sum("source_size").over(whole) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    ) / F.sum("_weight").over(onwards)
    levelled = weighted.withColumn("_level", level)
    # The first source that its share does not fill sets the level for itself and all after it.
    common = F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.col("_level"))).over(whole)
    return levelled.select(
        "source", "source_size",
        F.least(F.col("_cap"), F.coalesce(common * F.col("_weight"), F.col("_cap"))).alias("target"),
    )


def _bits(level: int) -> Column:
    """The ``level``-th group of bits of the document's hash, from the top."""
    return F.shiftrightunsigned("_hash", 64 - BUCKET_BITS * (level + 1)).bitwiseAND(F.lit((1 << BUCKET_BITS) - 1))


def extra_pass_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: the full passes, and the hash prefix below which documents get one more.

    ``sizes`` has ``source, size, _hash``.  Each level adds to the prefix the bucket
    in which the words still wanted run out, and looks only at that bucket's
    documents next.  The last bucket is taken if that brings the source nearer to
    its target.
    """
    full = F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast("long")
    found = stored(
        targets.withColumn("passes", full)
        .withColumn("_wanted", F.col("target") - F.col("passes") * F.col("source_size"))
        .withColumn("_prefix", F.lit(0).cast("long"))
        .withColumn("_last", F.lit(0).cast("long")),
        "mixing-targets",
    )
    last_bucket = (1 << BUCKET_BITS) - 1
    running = Window.partitionBy("source").orderBy("_bucket")
    for level in range(LEVELS):
        state = found.select(F.col("source").alias("_s"), "_prefix", "_wanted")
        inside = sizes.join(state, sizes["source"].eqNullSafe(F.col("_s")))
        if level:
            inside = inside.where(F.shiftrightunsigned("_hash", 64 - BUCKET_BITS * level) == F.col("_prefix"))
        sums = (
            inside.groupBy("source", "_wanted", _bits(level).alias("_bucket"))
            .agg(F.sum("size").alias("_words"))
            .withColumn("_sum", F.sum("_words").over(running))
        )
        reached = (F.col("_sum") > F.col("_wanted")) | (F.col("_bucket") == last_bucket)
        boundary = sums.groupBy(F.col("source").alias("_s")).agg(
            F.min(F.when(reached, F.struct("_bucket", (F.col("_sum") - F.col("_words")).alias("before"), "_words"))).alias("_at"),
            F.max("_sum").alias("_all"),
        )
        found = stored(
            found.drop("_last").join(boundary, F.col("source").eqNullSafe(F.col("_s")), "left").select(
                "source", "source_size", "target", "passes",
                (F.col("_wanted") - F.coalesce("_at.before", "_all", F.lit(0))).alias("_wanted"),
                (F.col("_prefix") * (last_bucket + 1) + F.coalesce("_at._bucket", F.lit(last_bucket))).alias("_prefix"),
                F.coalesce("_at._words", F.lit(0).cast("long")).alias("_last"),
            ),
            "mixing-thresholds",
        )
    nothing_wanted = F.col("target") <= F.col("passes") * F.col("source_size")
    return found.select(
        "source", "source_size", "target", "passes",
        F.when(nothing_wanted, F.lit(0).cast("long")).when(2 * F.col("_wanted") >= F.col("_last"), F.col("_prefix") + 1).otherwise(F.col("_prefix")).alias("_below"),
    )


def mixing_plan(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """One row per source with its target and thresholds, and the hash that picks its documents."""
    sizes = stored(
        docs.select(F.col(source).alias("source"), word_count(text).alias("size"), F.xxhash64(key).alias("_hash")),
        "mixing-sizes",
    )
    return extra_pass_thresholds(sizes, source_targets(sizes))


def _times_taken() -> Column:
    extra = F.shiftrightunsigned("_hash", 64 - BUCKET_BITS * LEVELS) < F.col("_below")
    return (F.col("passes") + extra.cast("long")).cast("long")


def mixed_documents(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, columns unchanged."""
    plan = mixing_plan(docs, key, source, text).select(F.col("source").alias("_source"), "passes", "_below")
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64(key).alias("_hash"))
    picked = row.join(plan, F.col(f"row.{source}").eqNullSafe(F.col("_source")))
    return picked.select("row", F.explode(F.array_repeat(F.lit(0), _times_taken().cast("int")))).select("row.*")


def source_mix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: its size, its source's size and target, and the words taken from it."""
    docs = read_table(spark, tables_dir, "documents")
    sizes = stored(
        docs.select("doc_id", "source", word_count("text").alias("size"), F.xxhash64("doc_id").alias("_hash")),
        "mixing-documents",
    )
    plan = extra_pass_thresholds(sizes, source_targets(sizes)).withColumnRenamed("source", "_source")
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _times_taken()).alias("taken"), "source"
    )

"""Quality rules combined by weak supervision.

Each rule looks at a few statistics of a document and votes: +1 good, -1 bad, 0
abstain.  No rule is trusted on its own.  Expectation-maximisation over the
corpus estimates how often each rule votes each way on good and on bad
documents, and the posterior probability of "good" replaces the usual demand that
a document pass every rule.

Everything runs as DataFrame expressions.  The model only needs the number of
documents per combination of votes, of which there are at most 3 to the power of
the number of rules, whatever the size of the corpus; that table is what the
estimation loops over.  The posterior is a sum of per-vote weights, so scoring is
an expression too.

Defined results for odd input: a null or empty text has no words and fails the
base rules; null or repeated ids are judged like any other row; columns named like
the statistics are replaced by the statistics; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evchunk.llm.storage import stored
from evchunk.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
NO_SYMBOL = r"[^#*$%&|<>]+"
NO_UPPER = r"[^\p{Lu}]+"
NO_LETTER = r"[^\p{L}]+"
SYMBOL_RUN = r"[#*$%&|<>]+"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
KEEP_PROBABILITY = 0.5
EM_ROUNDS = 50


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, x: total + x)


def repeated_window_words(words: Column) -> Column:
    """Words lying in a window of three words that occurs twice or more in the array.

    Only arrays with a repeated window are looked at closely.  There, sorting the
    windows by hash and position brings equal ones together.
    """

    def covered(positions: Column) -> Column:
        return _total(
            F.transform(positions, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(positions, i + 1) - p, F.lit(3))))
        )

    def positions(ranked: Column) -> Column:
        def alike(window: Column, other: Column) -> Column:
            return F.coalesce(window["hash"] == F.get(ranked, other)["hash"], F.lit(False))

        twice = F.filter(ranked, lambda x, i: alike(x, i + 1) | alike(x, i - 1))
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    def of_hashes(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(
            F.array_size(F.array_distinct(hashes)) < F.array_size(hashes), _let(_let(ranked, positions), covered)
        ).otherwise(F.lit(0).cast("long"))

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.array_size(w) - 3)
        return F.transform(starts, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    return _let(
        words,
        lambda w: F.when(F.array_size(w) > 3, _let(windows(w), of_hashes)).otherwise(F.lit(0).cast("long")),
    )


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the statistics the rules vote on, all counted over the whole text."""
    t = F.coalesce(F.col(text).cast("string"), F.lit(""))
    words = F.array_remove(F.split(t, WHITE_SPACE), "")
    lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(WORD))
    of_words = _let(
        words,
        lambda w: F.struct(
            F.array_size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_window_words(w).alias("n_repeat_words"),
        ),
    )
    of_lines = _let(
        lines,
        lambda x: F.struct(
            F.array_size(x).cast("long").alias("n_lines"),
            (F.array_size(x) - F.array_size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    counted = docs.withColumns({"_of_words": of_words, "_of_lines": of_lines})
    return counted.withColumns(
        {
            **{name: F.col(f"_of_words.{name}") for name in ("n_words", "word_chars", "n_repeat_words")},
            **{name: F.col(f"_of_lines.{name}") for name in ("n_lines", "n_dup_lines")},
            "n_symbols": F.length(F.regexp_replace(t, NO_SYMBOL, "")).cast("long"),
            "n_symbol_runs": F.regexp_count(t, F.lit(SYMBOL_RUN)).cast("long"),
            "n_upper": F.length(F.regexp_replace(t, NO_UPPER, "")).cast("long"),
            "n_letters": F.length(F.regexp_replace(t, NO_LETTER, "")).cast("long"),
        }
    ).drop("_of_words", "_of_lines")


def base_failed() -> Column:
    """Documents too short or too repetitive to consider, whatever the rules say."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def _votes(bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def default_rules() -> dict[str, Column]:
    """Votes on the statistics; the gap between "bad" and "good" is where a rule abstains."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    lines = F.greatest(F.col("n_lines"), F.lit(1))
    mean_length = F.col("word_chars") / words
    return {
        "symbols": _votes(F.col("n_symbols") > 0.1 * words, F.col("n_symbols") <= 0.02 * words),
        "symbol_words": _votes(F.col("n_symbol_runs") > 0.05 * words, F.col("n_symbol_runs") <= 0.01 * words),
        "letters": _votes(F.col("n_letters") < 0.88 * chars, F.col("n_letters") >= 0.93 * chars),
        "upper_case": _votes(F.col("n_upper") > 0.3 * chars, F.col("n_upper") <= 0.15 * chars),
        "repeated_lines": _votes(F.col("n_dup_lines") > 0.3 * lines, F.col("n_dup_lines") <= 0.05 * lines),
        "repeated_words": _votes(
            F.col("n_repeat_words") > 0.3 * words, F.col("n_repeat_words") <= 0.1 * words
        ),
        "word_length": _votes((mean_length < 2.5) | (mean_length > 12), (mean_length >= 3) & (mean_length <= 9)),
    }


@dataclass(frozen=True)
class VoteModel:
    """Log-odds of "good" before any vote, and what each rule's vote adds to them."""

    prior: float
    weights: Mapping[str, Mapping[int, float]]

    def probability(self, rules: Mapping[str, Column]) -> Column:
        score = F.lit(self.prior)
        for name, by_vote in self.weights.items():
            vote = rules[name]
            score = score + F.when(vote == -1, by_vote[-1]).when(vote == 1, by_vote[1]).otherwise(by_vote[0])
        return 1 / (1 + F.exp(-score))


#: How a rule is expected to vote before any data: (on bad documents, on good documents).
#: A bad document breaks a few rules and passes the others.
EXPECTED_VOTES = {-1: (0.35, 0.02), 0: (0.15, 0.08), 1: (0.50, 0.90)}
EXPECTED_BAD_SHARE = 0.1
#: Weight of these expectations, as a share of the documents.
EXPECTATION_WEIGHT = 0.05


def estimate(counts: Mapping[tuple[int, ...], int], names: list[str], rounds: int = EM_ROUNDS) -> VoteModel:
    """Expectation-maximisation over the number of documents per combination of votes.

    The expected votes above are the starting point, settle which of the two
    groups is called good, and stay in every round as a few documents' worth of
    evidence, so that a corpus without bad documents is not split in two.
    """
    belief = max(1.0, EXPECTATION_WEIGHT * sum(counts.values()))
    shares = (EXPECTED_BAD_SHARE, 1 - EXPECTED_BAD_SHARE)

    def model(totals: list[float], seen: dict[tuple[str, int], list[float]]) -> VoteModel:
        return VoteModel(
            math.log(totals[1] / totals[0]),
            {
                name: {v: math.log(seen[name, v][1] / totals[1]) - math.log(seen[name, v][0] / totals[0]) for v in (-1, 0, 1)}
                for name in names
            },
        )

    def expected() -> tuple[list[float], dict[tuple[str, int], list[float]]]:
        return [belief * share for share in shares], {
            (name, vote): [belief * share * p for share, p in zip(shares, by_group)]
            for name in names
            for vote, by_group in EXPECTED_VOTES.items()
        }

    found = model(*expected())
    for _ in range(rounds):
        totals, seen = expected()
        for votes, n in counts.items():
            score = found.prior + sum(found.weights[name][vote] for name, vote in zip(names, votes))
            good = 1 / (1 + math.exp(-max(-500.0, min(500.0, score))))
            for group, share in enumerate((n * (1 - good), n * good)):
                totals[group] += share
                for name, vote in zip(names, votes):
                    seen[name, vote][group] += share
        found = model(totals, seen)
    return found


def fit_votes(statistics: DataFrame, rules: Mapping[str, Column]) -> VoteModel:
    """Estimate the rules' accuracies from all rows of ``statistics`` that pass the base rules."""
    names = list(rules)
    patterns = (
        statistics.where(~base_failed())
        .groupBy(*[rules[name].alias(f"vote_{i}") for i, name in enumerate(names)])
        .count()
        .collect()
    )
    return estimate({tuple(row)[:-1]: row["count"] for row in patterns}, names)


def with_verdicts(statistics: DataFrame, model: VoteModel, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``base_failed``, ``quality_probability`` and ``kept``."""
    return (
        statistics.withColumn("base_failed", base_failed())
        .withColumn("quality_probability", model.probability(rules))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality_probability") >= KEEP_PROBABILITY))
    )


def keep_good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the base rules and are probably good, columns unchanged.

    The rows are written with their statistics, so the texts are looked at a single time.
    """
    everything = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
    statistics = stored(with_statistics(docs.select(everything, F.col(text).alias("text"))).drop("text"), "quality-documents", "zstd")
    rules = default_rules()
    return with_verdicts(statistics, fit_votes(statistics, rules), rules).where("kept").select("row.*")


def quality_verdicts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document.

    The statistics are written once and the model is fitted on them, so the texts
    are read a single time.
    """
    docs = read_table(spark, tables_dir, "documents")
    statistics = stored(with_statistics(docs.select("doc_id", "text")).drop("text"), "quality-statistics")
    rules = default_rules()
    judged = with_verdicts(statistics, fit_votes(statistics, rules), rules)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality_probability",
    )

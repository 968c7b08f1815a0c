"""Exact byte-pair encoding and decoding by dynamic programming over prefixes.

The encoding of a prefix of a word ends in exactly one token.  An automaton over the
vocabulary lists the tokens that are suffixes of each prefix.  The right one is the
token that stays apart from the last token of what lies before it: the two, put side
by side, would not have been merged across their border.  Storing that last token for
every prefix, shortest first, and following the tokens back from the end gives the
ids that merging pair by pair would give.

Words recur, so each worker remembers the ids of the short words it used last, up to a fixed number.

Defined results for odd input: a null text counts as empty and gives no ids; strings of
special tokens inside a text become those tokens; other columns are kept, and a column
named like the output is replaced; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from evchunk.context import ship_package
from evchunk.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: Marks the end of a word inside this module; no vocabulary symbol uses it.
WORD_END = "\0"
#: About 200 bytes each.
REMEMBERED_WORDS = 250_000
REMEMBERED_PIECES = 150_000
REMEMBERED_PAIRS = 150_000
#: Longer ones are encoded anew each time, so that what is remembered has a fixed size.
LONGEST_REMEMBERED = 64
NEVER = 1 << 60
ID_BITS = 24


class PrefixEncoder:
    """Encodes and decodes with a ``tokenizers`` BPE vocabulary given as JSON.

    Text is normalised and split into words by the vocabulary's own rules, which must
    drop white space; the ids of a word come from the dynamic programme.
    """

    def __init__(self, vocabulary_json: str):
        settings = json.loads(vocabulary_json)
        model = settings["model"]
        rules = Tokenizer.from_str(vocabulary_json)
        self._normalize = rules.normalizer.normalize_str if rules.normalizer else str
        self._split = rules.pre_tokenizer.pre_tokenize_str
        self._plain_words = self._pattern_of_plain_words(settings)
        self._special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self._special_pattern = regex.compile(
            "(" + "|".join(regex.escape(s) for s in sorted(self._special, key=len, reverse=True)) + ")"
        ) if self._special else None
        self._tokens = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self._special.items()}
        self._word_end = model["end_of_word_suffix"] or ""
        self._load_merges(model)
        self._known_apart = lru_cache(REMEMBERED_PAIRS)(self.stays_apart)
        self._known_word = lru_cache(REMEMBERED_WORDS)(self._word_ids)
        self._known_piece = lru_cache(REMEMBERED_PIECES)(self._encode_piece)

    @staticmethod
    def _pattern_of_plain_words(settings: dict) -> regex.Pattern | None:
        """The rules' own pattern for words, if they do nothing else to printable ASCII text than lower-case it."""
        normal = [n["type"] for n in (settings["normalizer"] or {}).get("normalizers", [])]
        steps = (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
        by_pattern = [(s["type"], s.get("behavior"), s.get("invert"), s.get("use_regex")) for s in steps]
        if normal != ["NFC", "Replace", "Lowercase"] or by_pattern != [("Split", "Removed", True, None), ("ByteLevel", None, None, False)]:
            return None
        return regex.compile(steps[0]["pattern"]["Regex"])

    def _split_words(self, piece: str) -> list[str]:
        if self._plain_words is not None and piece.isascii() and piece.isprintable():
            return self._plain_words.findall(piece.lower())
        return [word for word, _ in self._split(self._normalize(piece))]

    def _load_merges(self, model: dict) -> None:
        ids, end = model["vocab"], self._word_end
        # Ids index plain lists, and pairs of ids are one number, which keeps the tables small and quick to reach.
        self._rank: dict[int, int] = {}
        self._made = [-1] * (max(ids.values()) + 1)
        self._left, self._right = list(self._made), list(self._made)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        made = {left + right for left, right in pairs}
        spelled = {}
        for token, i in ids.items():
            if token not in made:
                spelled[i] = token[: -len(end)] + WORD_END if end and len(token) > len(end) and token.endswith(end) else token
        usable = dict(spelled)
        for rank, (left, right) in enumerate(pairs):
            a, b, joined = ids[left], ids[right], ids[left + right]
            self._rank[a << ID_BITS | b] = rank
            if joined in spelled:
                continue
            spelled[joined] = spelled[a] + spelled[b]
            self._made[joined], self._left[joined], self._right[joined] = rank, a, b
            # A token that its own text is not encoded as can never appear.
            if a in usable and b in usable and self.stays_apart(a, b, before=rank):
                usable[joined] = spelled[joined]
        self._automaton = ahocorasick.Automaton()
        for i, text in usable.items():
            self._automaton.add_word(text, (i, len(text)))
        self._automaton.make_automaton()

    def stays_apart(self, left: int, right: int, before: int = NEVER) -> bool:
        """Whether no merge earlier than ``before`` joins the two tokens across their border.

        Goes back in time: of the two parts that touch the border, the one merged last
        is taken apart first, and each pair of parts that met must have had no merge
        that came up before one of them grew.  Where the same merge also builds the
        right token, the one across the border, being further left, comes first.
        """
        rank, made = self._rank.get, self._made
        until = before
        while True:
            if rank(left << ID_BITS | right, NEVER) < until:
                return False
            made_left, made_right = made[left], made[right]
            if made_left > made_right:
                if made_left < until:
                    until = made_left
                left = self._right[left]
            elif made_right >= 0:
                if made_right < until:
                    until = made_right + 1
                right = self._left[right]
            else:
                return True

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, written in the vocabulary's own symbols."""
        text = word + WORD_END if self._word_end else word
        apart = self._known_apart
        last, start_of = [0] * (len(text) + 1), [NEVER] * (len(text) + 1)
        for end, (token, length) in self._automaton.iter(text):
            stop = end + 1
            if start_of[stop] != NEVER:
                continue
            start = stop - length
            if not start or (start_of[start] != NEVER and apart(last[start], token)):
                last[stop], start_of[stop] = token, start
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at = start_of[at]
        return ids[::-1]

    def _word_ids(self, word: str) -> bytes:
        return np.array(self.encode_word(word), dtype="<u4").tobytes()

    def _encode_piece(self, piece: str) -> bytes:
        return b"".join(
            [self._known_word(w) if len(w) <= LONGEST_REMEMBERED else self._word_ids(w) for w in self._split_words(piece)]
        )

    def _encode_plain(self, text: str) -> bytes:
        """Encode between spaces and line ends, which no word of the vocabulary's rules crosses."""
        pieces = text.replace("\n", " ").split(" ")
        known = self._known_piece
        return b"".join([known(p) if len(p) <= LONGEST_REMEMBERED else self._encode_piece(p) for p in pieces if p])

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text as unsigned 32-bit integers."""
        if not text:
            return np.empty(0, dtype="<u4")
        if self._special_pattern is None or not self._special_pattern.search(text):
            return np.frombuffer(self._encode_plain(text), dtype="<u4")
        parts = (
            np.array([self._special[part]], dtype="<u4").tobytes() if part in self._special else self._encode_plain(part)
            for part in self._special_pattern.split(text)
            if part
        )
        return np.frombuffer(b"".join(parts), dtype="<u4")

    def decode(self, ids: Sequence[int]) -> str:
        """The tokens' own strings, separated by spaces, as a vocabulary without a decoder gives them."""
        return " ".join(map(self._tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _encoder(vocabulary_json: str) -> PrefixEncoder:
    return PrefixEncoder(vocabulary_json)


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The vocabulary file (default: ``word_bpe_49k.json`` in ``TOKENIZER_DIR``) for use on every worker.

    The file has a fixed size of a few megabytes, whatever the size of the data.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _with_made(batch: pa.RecordBatch, kept: list[str], made: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *made.values()], names=[*kept, *made])


def _lists(found: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in found], dtype=np.int64))).astype(np.int32)
    values = np.concatenate(found).view(np.int32) if found else np.empty(0, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def encoded(docs: DataFrame, vocabulary: Broadcast, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Replace the column ``text`` by ``ids``, its token ids."""
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c not in (text, ids)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        for batch in batches:
            yield _with_made(batch, kept, {ids: _lists([encoder.encode(t.as_py()) for t in batch.column(text)])})

    schema = docs.select(*[f"`{c}`" for c in kept], F.lit(None).cast("array<int>").alias(ids)).schema
    return docs.select(*[f"`{c}`" for c in kept], f"`{text}`").mapInArrow(run, schema)


def token_digests(
    docs: DataFrame, vocabulary: Broadcast, key: str = "doc_id", text: str = "text", keep_ids: bool = False
) -> DataFrame:
    """Per row: its key, number of tokens, and SHA-256 of the ids and of the text decoded from them; and ``token_ids``, if wanted.

    Texts are encoded and decoded in one step, so that a task needs one encoder.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        for batch in batches:
            found = [encoder.encode(t.as_py()) for t in batch.column(text)]
            yield _with_made(batch, [key], ({"token_ids": _lists(found)} if keep_ids else {}) | {
                "n_tokens": pa.array([len(x) for x in found], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in found], pa.string()),
                "decoded_sha256": pa.array([hashlib.sha256(encoder.decode(x.tolist()).encode()).hexdigest() for x in found], pa.string()),
            })

    ids = [F.lit(None).cast("array<int>").alias("token_ids")] if keep_ids else []
    digests = [F.lit("").alias(c) for c in ("ids_sha256", "decoded_sha256")]
    schema = docs.select(key, *ids, F.lit(0).cast("long").alias("n_tokens"), *digests).schema
    return docs.select(key, text).mapInArrow(run, schema)


def token_digests_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return the digests of both."""
    return token_digests(read_table(spark, tables_dir, "documents"), load_vocabulary(spark))

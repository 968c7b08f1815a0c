import hashlib
import os

import pytest
from tokenizers import Tokenizer

from evchunk.llm.bpe import PrefixEncoder, encoded, load_vocabulary, token_digests

# Made up to reach unusual paths of the encoder.
TEXTS = [
    None, "", " ", "hello world", "aaaaaaaaaaaaaaaaaaaaaaaa aaa", "It's can't 'S !!!??? 123", "a</w>b </w>",
    "<|endoftext|>a b<|startoftext|><|endoftext|>", "İstanbul ﬁ Å 北京 ́x é É", "😀😀 👩‍👩‍👧\r\n\t\x0b\x00 a\x85b\xa0c", "x" * 3000, "ab " * 5000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_ids_and_text_equal_the_library(library):
    encoder = PrefixEncoder(library.to_str())
    for text in TEXTS:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == want
        assert encoder.decode(want) == library.decode(want, skip_special_tokens=False)


def test_documents_of_the_smallest_table(library, spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    vocabulary = load_vocabulary(spark)
    got = {r["doc_id"]: r for r in token_digests(docs, vocabulary).collect()}
    for row in docs.collect():
        ids = library.encode(row["text"], add_special_tokens=False).ids
        decoded = hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
        digest = hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        assert tuple(got[row["doc_id"]])[1:] == (len(ids), digest, decoded)


def test_other_columns_stay_and_output_name_is_replaced(spark):
    rows = [(1, None, "x"), (None, "hello", "y"), (None, "hello", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    out = encoded(docs, load_vocabulary(spark))
    assert out.columns == ["doc_id", "token_ids"]
    assert sorted(len(r["token_ids"]) for r in out.collect()) == [0, 1, 1]
    assert encoded(docs.limit(0), load_vocabulary(spark)).count() == 0

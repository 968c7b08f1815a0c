from corpus_pipeline import STAGES, run


def test_stages_keep_the_columns_of_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == columns, name
        docs = docs.checkpoint()
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > 0


def test_run_encodes_what_is_left(spark, sf001):
    out = run(spark, sf001)
    assert out.columns == ["doc_id", "token_ids", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert out.where("n_tokens <> size(token_ids)").isEmpty() and not out.isEmpty()

from evchunk.llm.quality_classifier import quality_scores


def test_held_out_documents_are_told_apart(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    scores = quality_scores(docs, labels)
    assert scores.count() == docs.count()
    unseen = scores.where("held_out").join(labels, "doc_id").select("score", "predicted", "quality").collect()
    good, bad = ([r["score"] for r in unseen if r["quality"] == q] for q in (1, 0))
    right_order = sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))
    assert right_order > 0.95
    assert sum(r["predicted"] == r["quality"] for r in unseen) > 0.95 * len(unseen)


def test_odd_rows_get_scores_and_labels_may_be_missing(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (2, "a b"), (2, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert [r["score"] for r in quality_scores(docs, labels).collect()] == [0.5] * 4
    assert quality_scores(docs.limit(0), labels).count() == 0

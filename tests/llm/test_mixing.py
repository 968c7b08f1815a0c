from evchunk.llm.mixing import mixed_documents, mixing_plan, source_targets


def plain_targets(sizes):
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    budget, free, targets = 1.5 * sum(sizes.values()), set(order), {}
    while True:
        shared = sum(weight[s] for s in free)
        over = [s for s in free if budget * weight[s] / shared > 2 * sizes[s]]
        if not over:
            return targets | {s: budget * weight[s] / shared for s in free}
        for s in over:
            targets[s] = 2 * sizes[s]
            free.discard(s)
        budget = 1.5 * sum(sizes.values()) - sum(targets.values())


def test_targets_share_out_what_capped_sources_leave(spark):
    sizes = {"a": 10, "b": 1000, "c": 30, "d": 400, "Z": 7, "é": 90, None: 250, "empty": 0}
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r["source"]: r["target"] for r in source_targets(rows).collect()}
    want = plain_targets(sizes)
    assert got.keys() == want.keys()
    assert all(abs(got[s] - want[s]) < 1e-6 for s in want)


def test_taken_words_come_near_the_targets_and_reruns_agree(spark):
    rows = [(i, "one two three " * (i % 7), f"s{i % 4}" if i % 4 else None, i) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target long")
    mix = mixed_documents(docs)
    assert mix.columns == docs.columns
    taken = {}
    for r in mix.collect():
        taken[r["source"]] = taken.get(r["source"], 0) + len(r["text"].split())
    for r in mixing_plan(docs).collect():
        assert abs(taken[r["source"]] - r["target"]) <= 20
    assert max(r["count"] for r in mix.groupBy("doc_id").count().collect()) <= 2
    assert mix.exceptAll(mixed_documents(docs.repartition(5))).isEmpty()


def test_empty_document_of_a_capped_source_gets_no_extra_pass(spark):
    rows = [(i, "" if i % 9 == 0 else "one two", "a") for i in range(60)] + [(i, "word " * 50, "b") for i in range(60, 160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixed_documents(docs).where("source = 'a'").groupBy("doc_id").count()
    assert {r["count"] for r in taken.collect()} == {2} and taken.count() == 60


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, None, None), (None, None, None)], "doc_id long, text string, source string")
    assert set(map(tuple, mixed_documents(docs).collect())) <= {(None, None, None)}
    assert mixed_documents(docs.limit(0)).count() == 0

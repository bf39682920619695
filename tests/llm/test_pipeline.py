import pyarrow as pa
import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages(spark, data_root, folder, scratch):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, f"{data_root}/{folder}").write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        if i < 4:
            assert docs.columns == columns
            counts.append(docs.count())
    assert counts[0] >= counts[1] >= counts[2] > counts[3] == counts[4] > 0.6 * counts[0]
    assert docs.select("doc_id").distinct().count() == counts[4]


def test_null_and_repeated_ids(spark, make_docs, scratch):
    # Texts and the address are made up for this test.
    text = lambda start: " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + start)}" for i in range(80))
    symbols = text(1).replace(" ", "### ")
    rows = [(None, text(0)), (None, text(0)), (None, symbols), (None, "12 34"), (None, text(2) + " a.b@example.com"), (7, text(3)), (7, symbols), (7, "12 34"), (8, text(4)), (8, text(4)), (8, text(4)), (9, text(4)), (None, text(4))]
    docs = make_docs([(i, t, "en", "s", len(t)) for i, t in rows])
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
    got = sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)
    assert got == sorted([(None, text(0)), (None, text(2) + " [EMAIL]"), (7, text(3)), (8, text(4))], key=str)


def test_empty_table(spark, make_docs, scratch):
    make_docs([(1, "x")]).limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_texts_reach_python_in_small_batches(spark, make_docs, scratch):
    docs = make_docs([(i, "word " * 60, "en") for i in range(3000)]).coalesce(1)
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    sizes = lambda: [r["n"] for r in docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n long").collect()]
    try:
        for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.keep_one_of_each_class, corpus_pipeline.pack_sequences):
            spark.conf.set(name, 10_000)
            stage(spark, docs, scratch)
            assert max(sizes()) <= corpus_pipeline.TEXTS_IN_BATCH
            spark.conf.set(name, 100)  # a smaller limit stays
            stage(spark, docs, scratch)
            assert max(sizes()) <= 100
    finally:
        spark.conf.set(name, before)

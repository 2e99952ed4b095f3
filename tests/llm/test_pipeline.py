import os

import pytest

import corpus_pipeline


def test_stages_keep_columns_and_rows(spark, data_root):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    base = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(base + "/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, base)
        assert kept.columns == docs.columns, name
        assert kept.join(docs, "doc_id", "left_anti").count() == 0
        empty = stage(spark, docs.limit(0), base)
        assert empty.count() == 0 and empty.columns == docs.columns
    result = corpus_pipeline.run(spark, base)
    n = result.count()
    assert 0 < n < before * 10 and sorted(r.slot for r in result.select("slot").collect()) == list(range(n))


def test_rows_without_an_id_and_repeated_rows(spark):
    # Made-up documents: one without an id, one that is there twice.
    text = lambda word: " ".join(f"{word}{i}" for i in range(50))
    rows = [(None, text("tree"), "a"), (1, text("river"), "a"), (1, text("river"), "a"), (2, text("stone"), "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2]
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert sorted(r.doc_id or 0 for r in mixed.collect()) == [0, 1, 1, 2]


def test_benchmark_passage_in_a_row_without_an_id(spark, scratch):
    # Made-up passage.
    passage = " ".join(f"question{i}" for i in range(30))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    docs = spark.createDataFrame([(None, "so " + passage), (None, "plain text"), (3, "more text")], "doc_id long, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    assert sorted(r.text for r in kept.collect()) == ["more text", "plain text"]

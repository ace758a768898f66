"""The stages of the corpus pipeline on a small made-up table."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_drops_what_it_should(spark, scratch):
    tail = " ".join(f"the word{k} of it" for k in range(60))
    item = "Which river runs through the old town before it meets the sea near the harbour"
    texts = {1: f"alpha {tail}", 2: f"beta {tail}", 3: None, 4: "12 + 3", 5: f"you idiot, you moron {tail[:90]}", 6: f"So: {item}. Yes.", 7: "a calm day at sea"}
    rows = [(k, t, "en" if t else None, "s", 1, 9) for k, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(7, 0, 1)], "doc_id long, toxic int, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        left.append(sorted(r.doc_id for r in docs.collect()))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "score"]
    assert left == [[1, 2, 5, 6, 7], [1, 2, 6, 7], [1, 6, 7], [1, 7]]
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == {1, 7}


def test_repeated_rows_and_rows_without_an_id_are_kept_once(spark):
    rows = [(1, "one calm day"), (1, "one calm day"), (2, "ONE calm day"), (None, "one calm day"), (None, "a quiet night"), (None, "a quiet night"), (3, "by the sea")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.one_of_each(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == [(1, "one calm day"), (3, "by the sea"), (None, "a quiet night")]


def test_benchmark_items_go_without_an_id_too(spark, scratch):
    item = "Which river runs through the old town before it meets the sea near the harbour"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(None, item), (None, "a calm day"), (4, f"So: {item}."), (5, None)], "doc_id long, text string")
    left = corpus_pipeline.without_benchmark(spark, docs, scratch)
    assert sorted(map(tuple, left.collect()), key=str) == [(5, None), (None, "a calm day")]

from corpus import odd_documents

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    docs = odd_documents(spark)
    extra = [
        (20, "the quick brown fox jumps over the lazy dog and runs far away", "en", "d", 61, "x", 2.0),
        (21, "my password=hunter2hunter2 is made up for this test", "en", "d", 50, "x", 2.0),
    ]
    docs.unionByName(spark.createDataFrame(extra, docs.schema)).write.parquet(f"{tmp_path}/documents.parquet")
    items = [(1, "quick brown fox jumps over the lazy dog and runs")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = [p for r in corpus_pipeline.run(spark, str(tmp_path)).collect() for p in r.pieces]
    texts = {}
    for p in sorted(pieces, key=lambda p: p.part):
        texts[p.doc_id, p.text if p.doc_id == 7 else None] = texts.get((p.doc_id, None), "") + p.text
    assert sorted(i for i, _ in texts if i is not None) == [5, 6, 7, 7, 21] and (None, None) in texts
    assert texts[21, None] == "my password=[secret] is made up for this test"
    assert len(texts[5, None]) == 800_000

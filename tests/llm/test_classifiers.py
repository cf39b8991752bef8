import os
import zlib

from corpus import documents, odd_documents
from pyspark.sql import functions as F

from ticklake.llm import quality, queries, toxicity

SF = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def judged(spark, query, label, parts, part):
    labels = spark.read.parquet(f"{SF}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    rows = query(spark, SF).join(labels, "doc_id", "left").collect()
    assert len(rows) == spark.read.parquet(f"{SF}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == part) for r in rows)
    return [r for r in rows if r.held_out and r.label is not None]


def balanced_accuracy(rows):
    hit = lambda label: sum(r.predicted == label for r in rows if r.label == label) / sum(r.label == label for r in rows)
    return (hit(0) + hit(1)) / 2


def test_quality_of_held_out_documents(spark):
    assert balanced_accuracy(judged(spark, queries.document_quality, "quality", 3, 1)) > 0.95


def test_toxicity_of_held_out_documents(spark):
    assert balanced_accuracy(judged(spark, queries.document_toxicity, "toxic", 5, 0)) > 0.95


def test_models_take_odd_rows_and_missing_classes(spark):
    docs = odd_documents(spark)
    measured = docs.select("doc_id", quality.statistics(F.col("text")).alias("statistics"), F.lit(1).alias("label"))
    for rows in (measured, measured.limit(0)):
        model = quality.QualityModel.fit(rows)
        scores = [r.s for r in measured.select(quality.quality_score(F.col("statistics"), model).alias("s")).collect()]
        assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    words = toxicity.learn_lexicon(docs.select("text", F.lit(1).alias("label")))
    known = docs.select("doc_id", toxicity.features(F.col("text"), words).alias("features"), F.lit(1).alias("label"), F.lit(False).alias("calibrates"))
    for rows, score in ((known, 1.0), (known.limit(0), 0.0)):
        model = toxicity.ToxicityModel.fit(rows)
        assert {r.score for r in model.score(known).collect()} == {score}


def test_lexicon_finds_forms_and_disguises(spark):
    texts = [f"you are a {w} {i}" for i, w in enumerate(["grumblo", "grumbla", "grumblish", "grumblo"])] + [f"you are a fine day {i}" for i in range(20)]
    labelled = documents(spark, texts).select("text", (F.col("doc_id") < 4).cast("int").alias("label"))
    lexicon = toxicity.learn_lexicon(labelled)
    assert "grum*" in lexicon and "fine" not in lexicon
    named = dict(zip(toxicity.FEATURES, toxicity.text_features("YOU GRUMBLONE, you grumb1y thing", lexicon)))
    assert (named["terms"], named["terms_near_you"], named["shouted_terms"], named["obfuscated"]) == (2, 2, 1, 1)

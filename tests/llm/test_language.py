import os
import zlib

import numpy as np
from corpus import documents, odd_documents
from pyspark.sql import functions as F

from ticklake.llm import language, queries
from ticklake.llm.language import LanguageModel, codewords, detected_language, keep_identified

SF = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(f"{SF}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_language(spark, SF).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == r.lang for r in held) >= 0.97 * len(held)


def test_codewords_differ():
    for n in (2, 4, 5, 12):
        code = codewords(n)
        assert len({tuple(row) for row in code}) == n
        assert (code.min(axis=0) < code.max(axis=0)).all()
    assert (np.abs(codewords(12)[:, None] - codewords(12)[None]).sum(axis=2) + 99 * np.eye(12)).min() >= 3


def test_signs_and_numbers_are_no_letters(spark):
    docs = documents(spark, ["½ ² ①", "½ ² ① é", "12 _ +"])
    model = LanguageModel.fit(documents(spark, ["some text"]).select("text", "lang"))
    found = docs.select("doc_id", detected_language(F.col("text"), model)["lang_pred"].alias("l")).collect()
    assert {r.doc_id: r.l for r in found} == {0: "und", 1: "en", 2: "und"}


def test_many_languages(spark):
    name = lambda i: "".join(chr(97 + i // 26**p % 26) for p in range(3))
    texts = [f"{name(i)}{name(i * 7 % 17576)} " * 8 for i in range(1500)]
    docs = documents(spark, texts, [f"l{i}" for i in range(1500)])
    model = LanguageModel.fit(docs.select("text", "lang"))
    assert len(model.languages) == 1500 and len({tuple(row) for row in model.code}) == 1500
    found = docs.select("lang", detected_language(F.col("text"), model)["lang_pred"].alias("l")).collect()
    assert sum(r.lang == r.l for r in found) > 1000


def test_slices_hold_every_sequence_once(monkeypatch):
    whole = np.sort(np.concatenate(list(language.ngram_buckets(b"some  Text with words"))))
    monkeypatch.setattr(language, "SLICE", 4)
    assert (np.sort(np.concatenate(list(language.ngram_buckets(b"some  Text with words")))) == whole).all()


def test_odd_rows_and_models(spark):
    docs = odd_documents(spark)
    model = LanguageModel.fit(docs.select("text", "lang"))
    assert model.languages == ["de", "en", "fr"]
    found = docs.select("doc_id", "text", detected_language(F.col("text"), model).alias("found")).collect()
    assert {r.found.lang_pred for r in found if r.text is None or not any(c.isalpha() for c in r.text)} == {"und"}
    assert all(r.found.lang_pred != "und" for r in found if r.text and any(c.isalpha() for c in r.text))
    kept = keep_identified(docs, model)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 4
    empty = LanguageModel.fit(documents(spark, []).select("text", "lang"))
    assert docs.select(detected_language(F.col("text"), empty)["lang_pred"].alias("l")).distinct().collect() == [("und",)]
    single = LanguageModel.fit(documents(spark, ["only one"]).select("text", "lang"))
    assert documents(spark, ["more"]).select(detected_language(F.col("text"), single)["lang_pred"].alias("l")).first().l == "en"

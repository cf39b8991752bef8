"""Toxic texts by boosted trees over a few dense features, with calibrated scores."""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

FEATURES = (
    "terms", "term_density", "strongest_term", "odds_density", "summed_odds", "terms_near_you", "shouted_terms", "upper_words", "exclamations", "obfuscated",
)
#: Numbers of letters that start a word and stand for all its forms.
STEMS = (4, 6)
#: Words that address the reader, in English, German, French and Spanish.
YOU = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes vosotros".split())
#: Digits and signs that stand for letters inside a word.
_DISGUISE = str.maketrans("013457@$", "oleastas")
_WORD = re.compile(r"[^\W_](?:[\w@$*]*[^\W_])?")


def _terms_of(word: str) -> tuple[str, ...]:
    """A lower-cased word with disguised letters restored, and its stems, which are marked by a star."""
    plain = word.lower()
    if not plain.isalpha() and any(c.isalpha() for c in plain):
        plain = plain.translate(_DISGUISE)
    return (plain, *(plain[:n] + "*" for n in STEMS if len(plain) > n))


def document_terms(text: Column) -> Column:
    """The distinct words and stems of a text column."""

    @arrow_udf("array<string>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([sorted({t for w in set(_WORD.findall(x or "")) for t in _terms_of(w)}) for x in texts.to_pylist()], pa.list_(pa.string()))

    return of(text)


def learn_lexicon(labelled: DataFrame, least_docs: int = 3, least_odds: float = 2.0) -> dict[str, float]:
    """Words and stems that mark toxic texts, with their log odds.

    Reads columns ``text`` and ``label`` (0 or 1).  A term must occur in at
    least ``least_docs`` toxic texts; equal texts count once.  The driver reads the
    lexicon and sends it to every task, so pass a bounded number of texts.
    """
    docs = labelled.where(F.col("label").isin(0, 1)).dropDuplicates(["text", "label"]).select("label", document_terms(F.col("text")).alias("terms"))
    totals = {r.label: r.n for r in docs.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    odds = F.log((F.col("toxic") + 0.1) / (toxic + 0.2)) - F.log((F.col("clean") + 0.1) / (clean + 0.2))
    counts = docs.select("label", F.explode("terms").alias("term")).groupBy("term").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean"))
    found = counts.where(F.col("toxic") >= least_docs).withColumn("odds", odds).where(F.col("odds") >= least_odds)
    return {r.term: r.odds for r in found.collect()}


def text_features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """The values of ``FEATURES`` for a text; all 0 for one without words."""
    words = _WORD.findall(text or "")
    if not words:
        return [0.0] * len(FEATURES)
    known: dict[str, float] = {}
    hits, you, disguised = [], [], 0
    for i, word in enumerate(words):
        odds = known.get(word)
        if odds is None:
            odds = known[word] = max(lexicon.get(t, 0.0) for t in _terms_of(word))
        if odds:
            hits.append((i, odds, word))
            disguised += not word.isalpha()
        elif word.lower() in YOU:
            you.append(i)
    near = 0
    for i, _, _ in hits:
        at = bisect_left(you, i - 5)
        near += at < len(you) and you[at] <= i + 5
    distinct = {w.lower(): odds for _, odds, w in hits}
    upper = sum(w.isupper() and len(w) > 1 for w in words)
    return [
        float(len(distinct)),
        100.0 * len(hits) / len(words),
        max(distinct.values(), default=0.0),
        100.0 * sum(odds for _, odds, _ in hits) / len(words),
        sum(distinct.values()),
        float(near),
        float(sum(w.isupper() for _, _, w in hits)),
        upper / len(words),
        text.count("!") / len(words),
        float(disguised),
    ]


def features(text: Column, lexicon: dict[str, float]) -> Column:
    """Array of a text column's features."""
    shared = SparkSession.active().sparkContext.broadcast(lexicon)

    @arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t, shared.value) for t in texts.to_pylist()], pa.list_(pa.float64()))

    return of(text)


@dataclass
class ToxicityModel:
    """Boosted trees and the isotonic curve from their probability to the calibrated one."""

    trees: PipelineModel | None
    curve: list[tuple[float, float]]

    @staticmethod
    def fit(rows: DataFrame, trees: int = 15, depth: int = 3) -> ToxicityModel:
        """Learns from columns ``features``, ``label`` and ``calibrates``.

        Rows that calibrate fit the isotonic curve, the others the trees.  With
        labels of only one kind, every score is that label.
        """
        flat = rows.where(F.col("label").isin(0, 1)).select(
            F.col("label").cast("double"), "calibrates", *[F.col("features")[i].alias(name) for i, name in enumerate(FEATURES)]
        )
        kinds = [r.label for r in flat.where(~F.col("calibrates")).select("label").distinct().collect()]
        if len(kinds) < 2:
            return ToxicityModel(None, [(0.0, kinds[0] if kinds else 0.0)])
        stages = [VectorAssembler(inputCols=list(FEATURES), outputCol="vector"), GBTClassifier(featuresCol="vector", maxIter=trees, maxDepth=depth, seed=1)]
        model = Pipeline(stages=stages).fit(flat.where(~F.col("calibrates")))
        judged = model.transform(flat.where("calibrates")).select("label", vector_to_array("probability")[1].alias("raw"))
        if judged.isEmpty():
            return ToxicityModel(model, [(0.0, 0.0), (1.0, 1.0)])
        curve = IsotonicRegression(featuresCol="raw", labelCol="label").fit(judged)
        return ToxicityModel(model, list(zip(curve.boundaries.toArray().tolist(), curve.predictions.toArray().tolist())))

    def score(self, rows: DataFrame) -> DataFrame:
        """``doc_id`` and ``score`` of rows with columns ``doc_id`` and ``features``.

        The calibrated value makes up nearly all of a score; a hundredth comes
        from the trees' own probability, so that documents on one step of the
        curve stay in order.
        """
        if self.trees is None:
            return rows.select("doc_id", F.lit(self.curve[0][1]).alias("score"))
        flat = rows.select("doc_id", *[F.col("features")[i].alias(name) for i, name in enumerate(FEATURES)])
        raw = vector_to_array("probability")[1]
        return self.trees.transform(flat).select("doc_id", (0.99 * self._calibrated(raw) + 0.01 * raw).alias("score"))

    def _calibrated(self, raw: Column) -> Column:
        """Linear between the points of the curve, level beyond its ends."""
        value = F.lit(self.curve[-1][1])
        for (x0, y0), (x1, y1) in reversed(list(zip(self.curve, self.curve[1:]))):
            between = y0 + (raw - x0) * ((y1 - y0) / (x1 - x0)) if x1 > x0 else F.lit(y1)
            value = F.when(raw < x1, between).otherwise(value)
        return F.when(raw <= self.curve[0][0], self.curve[0][1]).otherwise(value)

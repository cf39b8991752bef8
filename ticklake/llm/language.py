"""Language identification by error-correcting output codes over character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ticklake.plans.catalog import ensure_checkpoint_dir

#: Hashed n-gram features; the model holds one weight per feature and codeword bit.
BUCKETS = 1 << 16
#: Most codeword bits; up to five languages get every distinct split into two groups.
MAX_BITS = 15
#: Bytes turned into features at a time, which bounds the memory a very long text needs.
SLICE = 1 << 20
#: Occurrences added to every feature of every language.
_PRIOR = 0.01
UNDETERMINED = "und"


def ngram_buckets(data: bytes) -> Iterator[np.ndarray]:
    """Feature numbers of all two-, three- and four-byte sequences, white space and ASCII case folded.

    They come slice by slice; a sequence belongs to the slice in which it starts.
    """
    folded = b" " + b" ".join(data.lower().split()) + b" "
    for at in range(0, len(folded), SLICE):
        raw = np.frombuffer(folded[at : at + SLICE + 3], np.uint8).astype(np.uint32)
        grams, found = raw, []
        for n in (2, 3, 4):
            grams = (grams[:-1] * np.uint32(257) + raw[n - 1 :]) if len(grams) > 1 else grams[:0]
            mixed = (grams[:SLICE] + np.uint32(n)) * np.uint32(2654435761)
            found.append(mixed >> np.uint32(16))
        yield np.concatenate(found)


def codewords(n: int) -> np.ndarray:
    """A 0/1 row per language: every split of up to five languages, else random splits far apart.

    Random codes are drawn with a fixed seed; among 50 draws the one whose
    closest two rows differ most is taken.  For thousands of languages a single
    draw of twice as many bits does.
    """
    if n <= 5:
        splits = np.arange(1, max(2, 1 << max(n - 1, 0)))
        return ((splits[None, :] >> np.arange(n)[:, None]) & 1).astype(np.int8)
    bits = max(MAX_BITS, 4 * int(np.ceil(np.log2(n))))
    rng = np.random.default_rng(7)
    if n > 2000:
        return rng.integers(0, 2, (n, 2 * bits), dtype=np.int8)

    def gap(code: np.ndarray) -> int:
        wide = code.astype(np.float32)
        alike = wide @ wide.T + (1 - wide) @ (1 - wide).T
        apart = bits - alike + bits * np.eye(n)
        return int(apart.min()) if (wide.min(axis=0) < wide.max(axis=0)).all() else -1

    return max((rng.integers(0, 2, (n, bits), dtype=np.int8) for _ in range(50)), key=gap)


@dataclass
class LanguageModel:
    """Codewords and one linear n-gram classifier per codeword bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    @staticmethod
    def fit(labelled: DataFrame) -> LanguageModel:
        """Learns from columns ``text`` and ``lang``; rows with a null in either are left out.

        The n-grams of all rows are counted per language on the executors,
        which also sum the languages' shares on each side of every codeword
        bit.  The driver reads these sums, one row per feature, and the names
        of the languages, however many there are.

        Each bit's classifier weighs an n-gram by its log odds between the
        bit's two groups of languages, which count alike whatever their number
        of rows.
        """
        ensure_checkpoint_dir(labelled.sparkSession)
        rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
        counted = (
            rows.select("lang", F.col("text").cast("binary").alias("text"))
            .mapInPandas(_count_ngrams, "lang string, counts array<long>")
            .select("lang", F.posexplode("counts").alias("bucket", "n"))
            .where("n > 0")
            .groupBy("lang", "bucket")
            .agg(F.sum("n").alias("n"))
            .checkpoint()
        )
        totals = counted.groupBy("lang").agg(F.sum("n").alias("total")).orderBy("lang").collect()
        languages, code = [r.lang for r in totals], codewords(len(totals))
        if not languages:
            return LanguageModel([], code[:0], np.zeros((BUCKETS, 0), np.float32))
        scale = np.array([1 / (r.total + _PRIOR * BUCKETS) for r in totals])
        sides = labelled.sparkSession.createDataFrame([(lang, float(x), word.tolist()) for lang, x, word in zip(languages, scale, code)], "lang string, scale double, code array<int>")
        share = F.col("n") * F.col("scale")
        summed = counted.join(sides, "lang").groupBy("bucket").agg(
            F.sum(share).alias("all"), F.array(*[F.sum(share * F.col("code")[b]) for b in range(code.shape[1])]).alias("ones")
        )
        ones, everything = np.zeros((BUCKETS, code.shape[1])), np.zeros((BUCKETS, 1))
        for r in summed.collect():
            ones[r.bucket], everything[r.bucket] = r.ones, r["all"]
        ones, everything = ones + _PRIOR * (scale @ code), everything + _PRIOR * scale.sum()
        size = code.sum(axis=0)
        weights = np.log(ones / np.maximum(size, 1) + 1e-12) - np.log(np.maximum(everything - ones, 0) / np.maximum(len(code) - size, 1) + 1e-12)
        return LanguageModel(languages, code, np.where((size == 0) | (size == len(code)), 0, weights).astype(np.float32))

    def decode(self, text: bytes | None) -> tuple[str, float, bool]:
        """Language, score and whether the decision is ambiguous.

        Every bit's margin is the mean weight of the text's n-grams.  A
        codeword's loss sums ``log(1 + exp(-margin))`` over its bits, each bit
        weighted by how sure its classifier is; the codeword of least loss wins.
        The score is its share of ``exp(-loss)`` over all codewords, with
        margins scaled by the square root of the number of n-grams.
        """
        if not text or not self.languages or not any(map(str.isalpha, text.decode("utf-8", "replace"))):
            return UNDETERMINED, 0.0, True
        total, n = np.zeros(self.weights.shape[1]), 0
        for grams in ngram_buckets(text):
            total += np.ones(len(grams), np.float32) @ self.weights[grams]
            n += len(grams)
        margin = total / max(n, 1) * np.sqrt(n)
        signs = 2.0 * self.code - 1
        sure = np.abs(margin) / max(np.abs(margin).sum(), 1e-12)
        loss = (np.logaddexp(0, -signs * margin) * sure).sum(axis=1)
        share = np.exp(loss.min() - loss)
        best = int(np.argmin(loss))
        score = float(share[best] / share.sum())
        second = float(np.partition(share, -2)[-2] / share.sum()) if len(share) > 1 else 0.0
        return self.languages[best], score, score - second < 0.05


def _count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row of feature counts per language for all rows of a task."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            total = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for grams in ngram_buckets(text):
                if len(grams) > BUCKETS // 8:
                    total += np.bincount(grams, minlength=BUCKETS)
                else:
                    np.add.at(total, grams, 1)
    if counts:
        yield pd.DataFrame({"lang": list(counts), "counts": list(counts.values())})


def detected_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for a text column.

    Null texts and texts without a letter give ``und``, 0 and true.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @pandas_udf("lang_pred string, score double, ambiguous boolean")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.decode(t) for t in texts], columns=["lang_pred", "score", "ambiguous"])

    return of(text.cast("binary"))


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the rows whose language can't be told; all columns are kept.

    These are null texts, texts without a letter, and those whose best two
    codewords are about equally near, such as a lone ``De.``.
    """
    found = detected_language(F.col("text"), model)
    return docs.withColumn("_found", found).where((F.col("_found.lang_pred") != UNDETERMINED) & ~F.col("_found.ambiguous")).drop("_found")

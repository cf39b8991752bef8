"""Corpus queries: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm import (
    collocations,
    decontamination,
    divergence,
    language,
    mixing,
    nearest,
    packing,
    quality,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
    url_rules,
)
from ticklake.plans.catalog import ensure_checkpoint_dir, table

#: Regional sites of the example domains, allowed or blocked whatever their words.
SITES = (
    url_rules.host_rule(url_rules.ALLOW, "org/"),
    url_rules.host_rule(url_rules.BLOCK, "example.org/es/"),
    url_rules.host_rule(url_rules.BLOCK, "example.org/en/1"),
    url_rules.host_rule(url_rules.ALLOW, "com/fr/"),
    url_rules.host_rule(url_rules.BLOCK, "com/de/"),
)
#: Most labelled documents that the toxicity model learns from.
MAX_LABELLED = 20_000


def _share(parts: int) -> Column:
    """A number from 0 to ``parts - 1`` that splits documents by id; -1 without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(-1))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The training sequence of every document's pieces, near-duplicates and documents of one source kept apart."""
    docs = table(spark, root, "documents")
    groups = simhash.near_duplicate_groups(docs, carry=(F.col("source"), F.length("text").alias("length")))
    return packing.pack_documents(groups.withColumnRenamed("root", "cluster"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    ensure_checkpoint_dir(spark)
    docs = table(spark, root, "documents").select("doc_id", quality.statistics(F.col("text")).alias("statistics")).checkpoint()
    labels = table(spark, root, "labels").where(_share(3) != 1).select("doc_id", F.col("quality").alias("label"))
    model = quality.QualityModel.fit(docs.join(labels, "doc_id"))
    scored = docs.select("doc_id", (_share(3) == 1).alias("held_out"), quality.quality_score(F.col("statistics"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    return nearest.top_by_inner_product(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by shape, a digest of the known shapes' places, and all places."""
    found = secret_scan.find_secrets(table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    known = F.filter("spans", lambda s: s.kind != "entropy")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(places(known), 256).alias("base_sha256"), places("spans").alias("spans")
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return url_rules.judge_urls(table(spark, root, "pages"), SITES)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document, and whether it exceeds a context of 4,096."""
    return token_counts.count_tokens(table(spark, root, "documents")).withColumn("over_limit", F.col("n_tokens") > 4096)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, by SimHash over three-word shingles."""
    groups = simhash.near_duplicate_groups(table(spark, root, "documents"), shingle=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in ten-word windows of benchmark items, and passages that come close to one."""
    hits = decontamination.benchmark_hits(table(spark, root, "documents"), table(spark, root, "benchmark"), window=10)
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
        F.array_join(F.transform("near", lambda p: F.concat_ws(":", p.item, p.first, p.last)), ",").alias("near"),
    )


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, root, "documents")
    model = language.LanguageModel.fit(docs.where(_share(4) != 2).select("text", "lang"))
    found = language.detected_language(F.col("text"), model).alias("found")
    return docs.select("doc_id", (_share(4) == 2).alias("held_out"), found).select("doc_id", "held_out", "found.*")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled ones, ``MAX_LABELLED`` at most.

    A quarter of these calibrates the scores; the rest gives the lexicon and the trees.
    """
    ensure_checkpoint_dir(spark)
    docs = table(spark, root, "documents")
    chosen = (
        table(spark, root, "labels")
        .where((_share(5) != 0) & F.col("toxic").isNotNull())
        .select("doc_id", F.col("toxic").alias("label"), (_share(5) == 1).alias("calibrates"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MAX_LABELLED)
    )
    known = docs.join(F.broadcast(chosen), "doc_id").select("text", "label", "calibrates").checkpoint()
    lexicon = toxicity.learn_lexicon(known.where(~F.col("calibrates")))
    features = toxicity.features(F.col("text"), lexicon).alias("features")
    model = toxicity.ToxicityModel.fit(known.select("label", "calibrates", features).checkpoint())
    scored = model.score(docs.select("doc_id", features))
    return scored.select("doc_id", (_share(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of every language, of two to four words that occur at least 30 times."""
    return collocations.collocations(table(spark, root, "documents"), longest=4, least=30, keep=2000)


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Distance in word use between all sources of a language, and the 50 most telling terms of each."""
    return divergence.source_divergence(table(spark, root, "documents"), least_documents=30, top_terms=50)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document when sources are mixed 5 : 2 : 1 to one and a half times the corpus, none more than twice."""
    return mixing.mix_sources(table(spark, root, "documents"), weights=(5, 2, 1), share=Fraction(3, 2), repeats=2)

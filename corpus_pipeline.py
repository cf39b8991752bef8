"""Turns a table of raw documents into packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake.llm import decontamination, language, packing, secret_scan, simhash
from ticklake.plans.catalog import new_work_dir, table


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents in no language: those without a letter, or whose language can't be told.

    The model learns from the languages that the documents themselves state.
    """
    return language.keep_identified(docs, language.LanguageModel.fit(docs.select("text", "lang")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group whose SimHashes over three words differ in at most two bits."""
    return simhash.keep_one_per_group(docs, shingle=3, max_bits=2)


def decontaminate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, root, "benchmark"), window=10)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Masks passwords, keys and other random-looking strings, keeping every document."""
    return secret_scan.mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs all documents whole into sequences of bounded length."""
    return packing.packed_sequences(docs)


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("decontaminate", decontaminate),
    ("mask_secrets", mask_secrets),
    ("pack", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents of a data folder and returns the sequences.

    Every stage's result is written to the shared work folder and read again,
    so a lost executor costs no more than the stage at hand.
    """
    docs, folder = table(spark, root, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

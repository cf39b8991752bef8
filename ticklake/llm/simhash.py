"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ticklake.operators.components import connected_components
from ticklake.plans.catalog import ensure_checkpoint_dir

#: Reference fingerprints whose Hamming distances make up a fingerprint's row of the pivot table.
N_PIVOTS = 16
#: Shingles whose bits are summed at a time, which bounds the memory a very long text needs.
SLICE = 1 << 16


def text_fingerprint(text: bytes | None, shingle: int) -> int:
    """The signed 64-bit SimHash of a UTF-8 text; 0 for a text that is null or has no word.

    A bit is 1 if more than half of the shingle hashes have it set.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle, len(words)) - 1
    hashes = [xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts.tolist(), ends[span:].tolist())]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), SLICE):
        part = np.array(hashes[at : at + SLICE], np.uint64)
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """Column of 64-bit SimHash fingerprints over shingles of ``shingle`` words."""

    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text.cast("binary"))


def _pivots() -> list[int]:
    """Fixed references spread over the 64-bit space, as signed numbers."""
    return [int(np.uint64(xxhash.xxh64_intdigest(str(i), 0)).astype(np.int64)) for i in range(N_PIVOTS)]


def _packed_distances(value: Column, pivots: list[int]) -> Column:
    """Distances to up to eight pivots, one byte each, in one long."""
    packed = F.lit(0).cast("long")
    for i, pivot in enumerate(pivots):
        packed = packed.bitwiseOR(F.shiftleft(F.bit_count(value.bitwiseXOR(F.lit(pivot))).cast("long"), 8 * i))
    return packed


def _coordinates_within(a: Column, b: Column, bits: int) -> Column:
    """Whether no packed distance differs by more than ``bits``."""
    near = F.lit(True)
    for i in range(8):
        near &= F.abs(F.shiftright(a, 8 * i).bitwiseAND(F.lit(255)) - F.shiftright(b, 8 * i).bitwiseAND(F.lit(255))) <= bits
    return near


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a < b`` of the distinct values in ``fingerprint`` that differ in at most ``max_bits`` bits.

    Each fingerprint gets its row of the pivot table: the Hamming distances
    to all reference fingerprints.  By the triangle inequality, a pair whose
    distances to any one reference differ by more than ``max_bits`` is no
    link and is discarded on that row alone; survivors are verified on their
    bits.  Pairs come from equal bit blocks: the 64 bits are cut into
    ``max_bits + 3`` blocks, and any link leaves at least three of them equal.
    """
    blocks = max_bits + 3
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(cuts, cuts[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    value, pivots = F.col("fingerprint"), _pivots()
    keys = F.array(
        *[
            F.struct(F.lit(i).alias("kept"), value.bitwiseAND(F.lit(signed(sum(chosen))).cast("long")).alias("bits"))
            for i, chosen in enumerate(combinations(masks, 3))
        ]
    )
    table = distinct.select(
        value.alias("value"),
        _packed_distances(value, pivots[:8]).alias("near"),
        _packed_distances(value, pivots[8:]).alias("far"),
        F.explode(keys).alias("key"),
    ).select("value", "near", "far", "key.kept", "key.bits")
    a, b = table.alias("a"), table.alias("b")
    return a.join(
        b,
        (F.col("a.kept") == F.col("b.kept"))
        & (F.col("a.bits") == F.col("b.bits"))
        & (F.col("a.value") < F.col("b.value"))
        & _coordinates_within(F.col("a.near"), F.col("b.near"), max_bits)
        & _coordinates_within(F.col("a.far"), F.col("b.far"), max_bits)
        & (F.bit_count(F.col("a.value").bitwiseXOR(F.col("b.value"))) <= max_bits),
    ).select(F.col("a.value").alias("a"), F.col("b.value").alias("b"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2, carry: tuple[Column, ...] = ()) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``fingerprint`` (long), ``root`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links,
    the document's own included, and null only if no document of the group
    has an id.  ``root`` is the smallest fingerprint of the group.
    ``text_key`` is a hash of the text, which tells rows with a repeated id
    apart.  Null and empty texts have fingerprint 0 and are
    linked like any other; repeated rows are kept.  Copies are grouped by
    fingerprint before any pair is looked for, so a group of exact copies of
    any size costs one fingerprint.  ``carry`` names further columns to take
    along; all others are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select("doc_id", F.xxhash64("text").alias("text_key"), fingerprint(F.col("text"), shingle).alias("fingerprint"), *carry).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct, max_bits), "a", "b").withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "root", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "text_key", "fingerprint", "root", "component_id", *marked.columns[3:])


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest ``doc_id``.

    All columns are kept.  Of rows that repeat both id and text, one stays.  A
    group without any id keeps one of its documents.
    """
    whose, text_key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.xxhash64("text")
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_key"))).alias("first")
    kept = (
        near_duplicate_groups(docs, shingle, max_bits)
        .groupBy("root")
        .agg(first)
        .select(F.coalesce(F.col("first.doc_id").cast("string"), F.lit("")).alias("whose"), F.col("first.text_key").alias("text_key"))
    )
    rows = docs.select(F.struct("*").alias("row"), whose.alias("whose"), text_key.alias("text_key")).join(kept, ["whose", "text_key"], "left_semi")
    copies = Window.partitionBy("whose", "text_key").orderBy("text_key")
    return rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") == 1).select("row.*")

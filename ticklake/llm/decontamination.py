"""Benchmark passages inside documents, found with a distributed positional inverted index."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ticklake.plans.catalog import ensure_checkpoint_dir

#: Slots of the term filter that every task receives, whatever the size of the benchmark.
SLOTS = 1 << 20
#: What the index stores of a document: see ``postings``.
POSTINGS = pa.list_(pa.struct([("term", pa.string()), ("pos", pa.int32()), ("before", pa.string()), ("after", pa.string())]))
#: ASCII upper case folded, every other ASCII character but letters and digits a space.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: The same split for JVM expressions.
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or b"").translate(_FOLD).split()


def word_array(text: Column) -> Column:
    """The words of a text column as strings; empty for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lower, _GAP), lambda w: w != "")


def _slot(word: bytes) -> int:
    return zlib.crc32(word) & (SLOTS - 1)


def _term_filter(terms: DataFrame) -> object:
    """Broadcasts which slots the terms' hashes fall in: a table of fixed size, never the terms."""
    slots = terms.select(F.crc32("term").bitwiseAND(F.lit(SLOTS - 1)).cast("int").alias("slot")).distinct().toPandas()["slot"]
    table = np.zeros(SLOTS, np.uint8)
    table[slots.to_numpy(np.int64)] = 1
    return terms.sparkSession.sparkContext.broadcast(table.tobytes())


def _runs(words: list[bytes], length: int) -> Iterator[tuple[int, np.ndarray]]:
    """For 1 to ``length`` words the slots of all runs of so many consecutive words."""
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    total = np.zeros(len(words) + 1, np.uint64)
    for n in range(1, min(length, len(words)) + 1):
        total = total[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[n - 1 :] if n > 1 else hashes
        yield n, (((total + np.uint64(n)) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(44)).astype(np.int64)


def _run_filter(items: DataFrame, window: int) -> object:
    """Broadcasts which slots the half windows of all items fall in, as a table of fixed size."""

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item in batch["words"]:
                half = (min(len(item), window) + 1) // 2
                *_, (_, found) = _runs([w.encode() for w in item], half)
                yield pd.DataFrame({"slot": np.unique(found)})

    found = items.select("words").mapInPandas(slots, "slot long").distinct().toPandas()["slot"]
    table = np.zeros(SLOTS, bool)
    table[found.to_numpy(np.int64)] = True
    return items.sparkSession.sparkContext.broadcast(table)


def _in_runs(words: list[bytes], table: np.ndarray, length: int) -> list[int]:
    """Places of the words that lie in a run of the filter."""
    edges = np.zeros(len(words) + 1, np.int64)
    for n, slots in _runs(words, length):
        starts = np.flatnonzero(table[slots])
        edges[starts] += 1
        edges[starts + n] -= 1
    return np.flatnonzero(np.cumsum(edges)).tolist()


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term`` and ``n``: how often each of ``terms`` occurs in all texts; terms that never occur are left out."""
    wanted = _term_filter(terms)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = wanted.value
        for batch in batches:
            found: Counter = Counter()
            for text in batch["text"]:
                found.update(w for w in words_of(text) if table[_slot(w)])
            if found:
                yield pd.DataFrame({"term": [w.decode("utf-8", "replace") for w in found], "n": list(found.values())})

    counted = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "term string, n long")
    return counted.groupBy("term").agg(F.sum("n").alias("n")).join(terms, "term", "left_semi")


def postings(docs: DataFrame, terms: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """A row per document: ``doc_id``, ``text_key``, ``n_words`` and its ``postings`` of the given terms.

    A posting is the term, its word position and the ``window - 1`` words on
    either side, nearest first, so that a candidate phrase is checked without
    reading the text again.  Only places inside half a window of an item are
    stored.  A few other postings may be among them, since tasks know terms
    and half windows by fixed-size hash filters.
    """
    wanted, passages, reach = _term_filter(terms), _run_filter(items, window), window - 1

    def posting(words: list[bytes], i: int) -> dict:
        line = lambda around: b" ".join(around).decode("utf-8", "replace")
        before, after = words[max(0, i - reach) : i], words[i + 1 : i + 1 + reach]
        return {"term": line([words[i]]), "pos": i, "before": line(before[::-1]), "after": line(after)}

    @arrow_udf("n_words long, postings array<struct<term: string, pos: int, before: string, after: string>>")
    def index(texts: pa.Array) -> pa.Array:
        table, runs, n_words, found = wanted.value, passages.value, [], []
        for text in texts.to_pylist():
            words = words_of(text)
            n_words.append(len(words))
            found.append([posting(words, i) for i in _in_runs(words, runs, (window + 1) // 2) if table[_slot(words[i])]])
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(found, POSTINGS)], ["n_words", "postings"])

    indexed = index(F.col("text").cast("binary")).alias("indexed")
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), indexed).select("doc_id", "text_key", "indexed.*")


def _rarest_terms(items: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """The places of an item where some half window of it has its rarest term, earliest first among equals.

    Half windows with a term that no text holds can't occur and need no place.
    Of items shorter than a window, all places whose terms occur are taken.
    """
    half = (window + 1) // 2
    placed = items.select("item_id", "words", F.posexplode("words").alias("at", "term")).join(counts, "term", "left")
    mine = Window.partitionBy("item_id", "words").orderBy("at").rowsBetween(0, half - 1)
    here, short = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "term"), F.size("words") < window
    starts = placed.withColumns({"best": F.when(short, here).otherwise(F.min(here).over(mine)), "whole": short | (F.col("at") <= F.size("words") - half)})
    return starts.where(F.col("whole") & (F.col("best.n") > 0)).select("item_id", "words", "best.at", "best.term").distinct()


def _equal_run(a: Column, b: Column) -> Column:
    """How many leading elements of two arrays are equal."""
    n = F.least(F.size(a), F.size(b))
    differs = F.zip_with(F.slice(a, 1, n), F.slice(b, 1, n), lambda x, y: x != y)
    first = F.array_position(differs, True)
    return F.when(first > 0, first - 1).otherwise(n).cast("int")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``n_words``, ``n_hit``, ``item_ids``, ``n_near`` and ``near``.

    A document word is hit if it lies in an occurrence of ``window``
    consecutive words of a benchmark item; a shorter item counts as one
    window.  ``item_ids`` are the distinct non-null ids of such items as
    sorted strings.  ``near`` lists passages of items that are not among them
    but come close, by sharing at least half a window of consecutive words:
    ``item``, ``first`` and ``last`` word of the document.  ``n_near`` counts
    these items.

    The texts are read twice: once to count the benchmark's terms over the
    whole corpus, once to store postings of just those terms that are the
    rarest of some half window.  Every occurrence of a half window holds its
    rarest term, so joining postings with the places of these terms in the
    items finds all of them, aligned by their offset, whichever other words
    of the passage were changed; the words on both sides then
    tell how far the phrase extends.  Null and empty texts have no words,
    items without words match nothing, and repeated rows keep their number.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = benchmark.select("item_id", word_array(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    terms = items.select(F.explode("words").alias("term")).distinct()
    rarest = _rarest_terms(items, term_counts(docs, terms), window).checkpoint()
    indexed = postings(docs, rarest.select("term").distinct(), items, window).checkpoint()

    split = lambda c: F.filter(F.split(c, " "), lambda w: w != "")
    place, words = F.col("at"), F.col("words")
    back = _equal_run(split(F.col("p.before")), F.reverse(F.slice(words, F.greatest(place - window + 2, F.lit(1)), F.least(place, F.lit(window - 1)))))
    ahead = _equal_run(split(F.col("p.after")), F.slice(words, place + 2, window - 1))
    runs = (
        indexed.where(F.size("postings") > 0)
        .select("doc_id", "text_key", F.explode("postings").alias("p"))
        .distinct()
        .join(rarest, F.col("p.term") == F.col("term"))
        .select("doc_id", "text_key", "item_id", F.size("words").alias("n_item"), F.col("p.pos").alias("pos"), back.alias("back"), ahead.alias("ahead"))
        .withColumns({"run": F.col("back") + F.col("ahead") + 1, "need": F.least(F.col("n_item"), F.lit(window))})
        .where(F.col("run") * 2 >= F.col("need"))
    )
    exact = F.col("run") >= F.col("need")
    item, first, last = F.col("item_id").cast("string"), F.col("pos") - F.col("back"), F.col("pos") + F.col("ahead")
    spans = runs.select(
        "doc_id",
        "text_key",
        F.when(exact, F.struct(first.alias("first"), last.alias("last"))).alias("span"),
        F.when(exact, item).alias("item"),
        F.when(~exact & item.isNotNull(), F.struct(item.alias("item"), first.alias("first"), last.alias("last"))).alias("near"),
    )
    found = spans.groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_set("span")).alias("spans"), F.array_sort(F.collect_set("item")).alias("items"), F.collect_set("near").alias("near")
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("end")),
        lambda acc, s: F.struct(
            (acc.n + F.greatest(s.last - F.greatest(s.first - 1, acc.end), F.lit(0))).alias("n"), F.greatest(acc.end, s.last).alias("end")
        ),
        lambda acc: acc.n,
    )
    hits = found.select(
        F.col("doc_id").alias("hit_id"),
        F.col("text_key").alias("hit_key"),
        covered.alias("n_hit"),
        F.col("items").alias("item_ids"),
        F.array_sort(F.filter("near", lambda p: ~F.array_contains("items", p.item))).alias("near"),
    )
    none, nowhere = F.array().cast("array<string>"), F.array().cast("array<struct<item: string, first: int, last: int>>")
    return indexed.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left").select(
        "doc_id",
        "text_key",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", none).alias("item_ids"),
        F.size(F.array_distinct(F.coalesce("near", nowhere)["item"])).cast("long").alias("n_near"),
        F.coalesce("near", nowhere).alias("near"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a window of a benchmark item; all columns are kept."""
    hit = benchmark_hits(docs, benchmark, window).where("n_hit > 0").select("doc_id", "text_key").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    return rows.join(hit, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")), "left_anti").select("row.*")

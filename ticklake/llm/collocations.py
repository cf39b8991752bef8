"""Phrases whose words occur together far more often than apart, mined with stripes of next-word counts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.plans.catalog import ensure_checkpoint_dir

#: Text counted at a time, in bytes, up to the end of a piece.
PART = 1 << 22
#: Bits of the filter of frequent phrases, as a power of two: 8 MB whatever the corpus holds.
FILTER_BITS = 26
UNKNOWN_LANGUAGE = "und"

_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Lower-cases ASCII capitals, turns all that ends a piece into a line feed and tabs into spaces.
_FOLD = bytes(10 if b in _ENDS else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word)


def _places(keys: np.ndarray, n_bits: int) -> np.ndarray:
    """Place of each phrase's hash in a filter of ``n_bits``."""
    return (((keys ^ (keys >> np.uint64(32))) * _MIX) % np.uint64(n_bits)).astype(np.int64)


def _phrase_hashes(lang: str, words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on, given those of single words."""
    keys = np.array([_hash(lang.encode())], np.uint64) * _STEP + words
    for j in range(1, size):
        keys = keys[:-1] * _STEP + words[j:]
    return keys


def _parts(texts: list[bytes]) -> Iterator[bytes]:
    """The folded texts in parts that end with a piece, so that no phrase is torn apart."""
    folded, at = b"\n".join(texts).translate(_FOLD), 0
    while at < len(folded):
        end = folded.find(b"\n", at + PART)
        end = len(folded) if end < 0 else end
        yield folded[at:end]
        at = end


def _words(part: bytes) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Number and piece of every word, and the distinct words by number."""
    raw = np.frombuffer(part, np.uint8)
    inside = np.concatenate([[False], (raw != 32) & (raw != 10), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    letters = pa.py_buffer(raw[inside[1:-1]])
    known = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), letters).dictionary_encode()
    pieces = np.cumsum(raw == 10, dtype=np.int32)[starts]
    return known.indices.to_numpy().astype(np.int64), pieces, known.dictionary


def _stripes(lang: str, part: bytes, size: int, frequent: np.ndarray | None) -> pa.RecordBatch:
    """For each first ``size - 1`` words of a phrase, how often each next word follows."""
    ids, pieces, known = _words(part)
    at = np.arange(max(0, len(ids) - size + 1))
    if size > 1:
        hashes = np.fromiter(map(_hash, known.cast(pa.binary()).to_pylist()), np.uint64, len(known))[ids]
        places = _places(_phrase_hashes(lang, hashes, size - 1), 64 * len(frequent))
        seen = (frequent[places >> 6] >> (places & 63).astype(np.uint64)) & np.uint64(1) == 1
        at = at[(pieces[: len(at)] == pieces[size - 1 :]) & seen[:-1] & seen[1:]] if len(at) else at
    prefix = np.zeros(len(at), np.int64)
    for j in range(size - 1):
        prefix = np.unique(prefix * len(known) + ids[at + j], return_inverse=True)[1]
    phrases, first, counts = np.unique(prefix * len(known) + ids[at + size - 1], return_index=True, return_counts=True)
    begins = np.flatnonzero(np.diff(phrases // max(1, len(known)), prepend=-1))
    words = [known.take(pa.array(ids[at[first[begins]] + j])) for j in range(size - 1)]
    names = pc.binary_join_element_wise(*words, " ") if words else pa.array([""] * len(begins), pa.string())
    following = known.take(pa.array(ids[at[first] + size - 1]))
    stripes = pa.MapArray.from_arrays(pa.array([*begins, len(phrases)], pa.int32()), following, pa.array(counts, pa.int64()))
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(begins), pa.string()), names, stripes], ["lang", "prefix", "stripe"])


def _count(docs: DataFrame, size: int, least: int, frequent: np.ndarray | None) -> DataFrame:
    """All phrases of ``size`` words that occur often enough: ``lang``, ``phrase``, ``size`` and ``f``.

    Tasks emit stripes, and Spark merges them element by element.  A merged
    stripe stays a set of rows, since that of a common word may be long.  The
    stripe of the empty prefix holds all single words; its total, the number
    of words, is kept as the count of the empty phrase.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = defaultdict(list)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                texts[lang].append(text)
            for lang, of_lang in texts.items():
                for part in _parts(of_lang):
                    yield _stripes(lang, part, size, shared.value)

    found = docs.mapInArrow(stripes, "lang string, prefix string, stripe map<string, bigint>")
    merged = found.select("lang", "prefix", F.explode("stripe").alias("next", "n"))
    if size == 1:
        total = F.explode(F.array(F.struct("next", "n"), F.struct(F.lit("").alias("next"), "n"))).alias("x")
        merged = merged.select("lang", "prefix", total).select("lang", "prefix", "x.*")
    # one short key makes for smaller rows; no word holds a line feed
    counts = merged.groupBy(F.concat_ws("\n", "prefix", "next", "lang").alias("key")).agg(F.sum("n").alias("f"))
    prefix, following, lang = (F.split("key", "\n", 3)[i] for i in range(3))
    phrase = F.when(prefix == "", following).otherwise(F.concat_ws(" ", prefix, following)).alias("phrase")
    return counts.where((F.col("f") >= least) | (following == "")).select(lang.alias("lang"), phrase, F.lit(size).alias("size"), "f").checkpoint()


def _filter_of(phrases: DataFrame) -> np.ndarray:
    """One bit per hashed phrase: clear for most phrases that are not among these, never for one that is."""
    n_bits = 1 << FILTER_BITS

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros(len(batch), np.uint64)
            for i, (lang, phrase) in enumerate(zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist())):
                words = phrase.encode().split(b" ")
                keys[i] = _phrase_hashes(lang, np.array([_hash(w) for w in words], np.uint64), len(words))[0]
            yield pa.RecordBatch.from_arrays([pa.array(_places(keys, n_bits))], ["place"])

    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    rows = phrases.select("lang", "phrase").mapInArrow(places, "place long").groupBy(F.expr("place div 64").alias("at")).agg(F.bit_or(bit).alias("bits"))
    filled = np.zeros(n_bits // 64, np.int64)
    for r in rows.toLocalIterator():
        filled[r["at"]] = r.bits
    return filled.view(np.uint64)


def _parts_of(words: Column, size: Column, least: int) -> Column:
    """All shorter runs of at least ``least`` words within a phrase."""
    runs = lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))
    return F.flatten(F.transform(F.sequence(F.lit(least), size - 1), runs))


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, keep: int = 2000) -> DataFrame:
    """Each language's ``keep`` strongest phrases of 2 to ``longest`` words.

    Returns ``lang, rank, phrase, a, l, r, n, score``: ``a`` is how often the
    phrase occurs, ``l`` and ``r`` the same for its two parts where it is cut
    at its weakest place, ``n`` the number of words in the language, and
    ``score`` is 2,000,000 ``a / (l + r)`` rounded down, a million for parts
    that never occur apart.  Phrases lie within pieces of text between
    punctuation marks or line ends and occur at least ``least`` times.  One
    that lies within a longer phrase in at least four of five cases is left out.

    Phrases grow by one word per pass over the texts.  A phrase is counted
    only if its first and its last words are frequent themselves, which loses
    none.  Which ones are is looked up in a filter of fixed size; those that it
    lets through by chance are counted like all others and then dropped.

    Null texts count as empty, a null ``lang`` as ``und``.  Repeated rows
    count each time.  Ties in score go to the more frequent phrase, then to the
    smaller one in byte order.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    known = last = _count(rows, 1, least, None)
    for size in range(2, longest + 1):
        last = _count(rows, size, least, _filter_of(last))
        known = known.unionByName(last)

    words = F.split("phrase", " ")
    phrases = known.where(F.col("size") > 1)
    longer = phrases.where(F.col("size") > 2).select("lang", F.explode(F.array_distinct(_parts_of(words, F.col("size"), 2))).alias("phrase"), "f")
    within = longer.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    free = phrases.join(within, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < 80 * F.col("f")))

    cut = free.select("lang", "phrase", F.col("f").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    part = lambda start, n: F.array_join(F.slice(words, start, n), " ")
    cut = cut.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    cut = cut.join(known.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cut = cut.join(known.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    wide = lambda x: x.cast("decimal(19,0)")
    score = F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * wide(F.col("a")), wide(F.col("l") + F.col("r")))
    weakest = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    totals = known.where(F.col("phrase") == "").select("lang", F.col("f").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", rank).where(F.col("rank") <= keep)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

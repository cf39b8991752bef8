"""How far the word use of a language's sources lies apart, from exact counts of all common terms."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.perfect_hash import PerfectHash
from ticklake.plans.catalog import ensure_checkpoint_dir

#: Bytes of terms that are counted in one pass over the documents; more terms take further passes.
BYTES_AT_ONCE = 1 << 26
#: Terms of a perfect hash, on average.
SHARD = 1 << 16
#: Counters that a task holds before it hands them on.
HELD = 1 << 21
#: Text split into terms at a time.
PART = 1 << 22
#: Values of a block of terms, over all sources, when sources are compared.
CELLS = 1 << 22
#: Added to every count, so that a term that a source lacks is rare there and not impossible.
SMOOTHING = 5
SCALE = 1_000_000_000

#: Maps ASCII capitals to small letters and all other ASCII but small letters to blanks.
_TERMS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in lists that bound what a very long one needs."""
    at, letters = 0, text.translate(_TERMS)
    while at < len(letters):
        end = letters.find(b" ", at + PART) if len(letters) - at > PART else -1
        end = len(letters) if end < 0 else end
        yield letters[at:end].split()
        at = end


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of documents that hold each term, by language."""
    held: dict[str, Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, counts in held.items():
            columns = [pa.array([lang] * len(counts), pa.string()), pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "docs"])
        held.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            held[lang].update(set().union(*_terms(text.as_py())))
        if sum(map(len, held.values())) > HELD:
            yield from counted()
    yield from counted()


def _shard(term: Column, n_shards: Column | int) -> Column:
    return F.pmod(F.hash(term), F.lit(n_shards)).cast("int")


def _perfect_hashes(terms: DataFrame) -> dict[str, list[PerfectHash]]:
    """Perfect hashes of each language's terms, built by one task each."""

    def build(shard: pa.Table) -> pa.Table:
        built = PerfectHash.build(shard["term"].to_pylist())
        row = {"lang": shard["lang"][0].as_py(), "starts": built.starts, "bits": built.bits.tobytes(), "counted": built.counted.tobytes()}
        return pa.Table.from_pylist([row | {"terms": built.terms.to_pylist()}], pa.schema(types))

    types = [("lang", pa.string()), ("starts", pa.list_(pa.int64())), ("bits", pa.binary()), ("counted", pa.binary()), ("terms", pa.list_(pa.binary()))]
    shards = terms.groupBy("lang", "shard").applyInArrow(build, "lang string, starts array<long>, bits binary, counted binary, terms array<binary>")
    found = defaultdict(list)
    for r in shards.toLocalIterator():
        bits, counted = np.frombuffer(bytes(r.bits), np.uint8), np.frombuffer(bytes(r.counted), np.int32)
        found[r.lang].append(PerfectHash(r.starts, bits, counted, pa.array(map(bytes, r.terms), pa.binary())))
    return dict(found)


def _recount(docs: DataFrame, known: dict[str, list[PerfectHash]]) -> DataFrame:
    """Occurrences of the known terms by language and source, several rows per term possible."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots: dict[tuple[str, str], list[np.ndarray]] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), shards in slots.items():
                for shard, counts in zip(shared.value[lang], shards):
                    used = np.flatnonzero(counts)
                    columns = [pa.array([lang] * len(used), pa.string()), pa.array([source] * len(used), pa.string()), shard.terms.take(pa.array(used)), pa.array(counts[used])]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n"])
            slots.clear()

        for batch in batches:
            met: dict[tuple[str, str], Counter] = defaultdict(Counter)
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                if lang in shared.value:
                    for terms in _terms(text.as_py()):
                        met[lang, source].update(terms)
            for group, counts in met.items():
                terms, n = list(counts), np.fromiter(counts.values(), np.int64, len(counts))
                if group not in slots:
                    slots[group] = [np.zeros(len(shard.terms), np.int64) for shard in shared.value[group[0]]]
                for shard, totals in zip(shared.value[group[0]], slots[group]):
                    numbers = shard.numbers(terms)
                    totals[numbers[numbers >= 0]] += n[numbers >= 0]
                if sum(len(totals) for shards in slots.values() for totals in shards) > HELD:
                    yield from counted()
        yield from counted()

    return docs.mapInArrow(count, "lang string, source string, term binary, n long")


def common_term_counts(docs: DataFrame, least_documents: int) -> tuple[DataFrame, DataFrame]:
    """The terms in at least so many documents of their language, and their occurrences by source.

    Returns ``lang, term`` and ``lang, source, term, count``, the latter without
    zero counts.  Two passes over the documents: the first counts exactly in
    how many documents each term occurs.  The common ones are then dealt to
    perfect hashes, and the second pass adds up their occurrences in one slot
    per term and source; a term that only looks like a common one is told
    apart by the stored term.  ``docs`` has no nulls.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
    held = rows.select("lang", "text").mapInArrow(_document_counts, "lang string, term binary, docs long")
    common = held.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_documents).select("lang", "term").checkpoint()
    size, n = common.agg(F.coalesce(F.sum(F.octet_length("term") + 8), F.lit(0)), F.count(F.lit(1))).first()
    passes = max(1, -(-size // BYTES_AT_ONCE))
    dealt = common.withColumns({"turn": F.pmod(F.xxhash64("term"), F.lit(passes)), "shard": _shard(F.col("term"), max(1, n // passes // SHARD))})
    counts = None
    for turn in range(passes):
        some = _recount(rows, _perfect_hashes(dealt.where(F.col("turn") == turn)))
        counts = some if counts is None else counts.unionByName(some)
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("count")).checkpoint()
    text = F.col("term").cast("string").alias("term")
    return common.select("lang", text), counts.select("lang", "source", text, "count")


def _rate(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term among a group's occurrences, in whole billionths; exact, hence decimal."""
    wide = lambda x: x.cast("decimal(19,0)")
    return F.lit(1) + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * wide(count + SMOOTHING), wide(total + SMOOTHING * terms))


def _distances(counts: pa.Table, sources: pa.Table) -> pa.Table:
    """Summed differences between all sources of a language over one block of terms, each pair once."""
    names = sources["source"].to_pylist()
    place = {name: i for i, name in enumerate(names)}
    terms = counts["term"].combine_chunks().dictionary_encode()
    rates = np.repeat(sources["absent"].to_numpy()[:, None], len(terms.dictionary), axis=1)
    rates[[place[s] for s in counts["source"].to_pylist()], terms.indices.to_numpy()] = counts["rate"].to_numpy()
    pairs = [(names[i], names[j], d) for i in range(len(names)) for j, d in enumerate(np.abs(rates[i + 1 :] - rates[i]).sum(axis=1).tolist(), i + 1)]
    a, b, apart = zip(*pairs) if pairs else ((), (), ())
    lang = pa.array([sources["lang"][0].as_py()] * len(pairs), pa.string())
    return pa.table({"lang": lang, "a": pa.array(a, pa.string()), "b": pa.array(b, pa.string()), "value": pa.array(apart, pa.int64())})


def source_divergence(docs: DataFrame, least_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """How each source differs from the other sources of its language, and by which terms.

    Terms are runs of letters and of characters beyond ASCII, ASCII capitals
    lower-cased.  Only those in at least ``least_documents`` documents of a
    language count there.  Rates are in billionths, with ``SMOOTHING`` added to
    each count.  Returns ``lang, source, part, item, value, rank``:

    ``pair``
        each other source, with the sum of the differences between the rates
        of all terms, the largest first.
    ``term``
        the ``top_terms`` terms that are most frequent in the source compared
        with the whole language, with the difference.

    Null texts, languages and sources count as empty strings, and a source
    without any term is compared like all others.  Repeated rows count each
    time.  Ties go to the smaller item in byte order.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    common, counts = common_term_counts(docs, least_documents)
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sizes = common.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0, ["total", "terms"])
    whole = Window.partitionBy("lang")
    blocks = F.greatest(F.ceil(F.col("terms") * F.count(F.lit(1)).over(whole) / CELLS), F.lit(1))
    groups = groups.withColumns({"everything": F.sum("total").over(whole), "blocks": blocks}).checkpoint()

    rated = counts.join(groups, ["lang", "source"]).withColumn("rate", _rate(F.col("count"), F.col("total"), F.col("terms")))
    absent = F.when(F.col("terms") > 0, _rate(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    compared = (
        rated.select("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "term", "rate")
        .groupBy("lang", "block")
        .cogroup(groups.select("lang", block.alias("block"), "source", absent.alias("absent")).groupBy("lang", "block"))
        .applyInArrow(_distances, "lang string, a string, b string, value long")
        .groupBy("lang", "a", "b")
        .agg(F.sum("value").alias("value"))
    )
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = compared.select("lang", both.alias("x"), "value").select("lang", "x.source", F.lit("pair").alias("part"), "x.item", "value")

    usual = _rate(F.sum("count").over(Window.partitionBy("lang", "term")), F.col("everything"), F.col("terms"))
    terms = rated.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("rate") - usual).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    top = terms.where(F.col("value") > 0).withColumn("rank", rank).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", rank).unionByName(top)

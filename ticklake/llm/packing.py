"""Packing of documents into training sequences of a fixed length."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.plans.catalog import ensure_checkpoint_dir

#: Characters of a sequence, about 2,048 tokens; every piece also takes one for its end marker.
CAPACITY = 8192
#: Pieces packed together, on average: enough to fill sequences tightly, few enough for one task's memory.
BLOCK = 5000


def best_fit(sizes: list[int], conflicts: list[tuple], capacity: int) -> list[int]:
    """A bin number per item, so that no bin exceeds ``capacity`` or holds two items that share a conflict key.

    Larger items come first.  Open bins are kept in order of the room they have
    left, each with a bitmap of the sources and clusters it holds.  An item
    goes to the first bin with enough room and, while that one's bitmap
    conflicts, on to its successor, so it ends in the tightest bin that may
    take it; if none may, it opens a new one.
    """
    shared = Counter(key for keys in conflicts for key in set(keys))
    bits = {key: 1 << i for i, key in enumerate(k for k, n in shared.items() if n > 1)}
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    chosen = [0] * len(sizes)
    open_bins: list[tuple[int, int]] = []
    held: list[int] = []
    for i in order:
        mask = 0
        for key in conflicts[i]:
            mask |= bits.get(key, 0)
        at = bisect_left(open_bins, (sizes[i], -1))
        while at < len(open_bins) and held[open_bins[at][1]] & mask:
            at += 1
        if at < len(open_bins):
            room, number = open_bins.pop(at)
        else:
            room, number = capacity, len(held)
            held.append(0)
        held[number] |= mask
        chosen[i] = number
        if room > sizes[i]:
            insort(open_bins, (room - sizes[i], number))
    return chosen


def _n_pieces(length: Column, capacity: int) -> Column:
    return F.greatest(F.ceil(length / (capacity - 1)), F.lit(1)).cast("int")


def _in_blocks(pieces: DataFrame, n_pieces: int) -> DataFrame:
    """Deals pieces out evenly over blocks, so that a source or cluster of any size is spread like all others."""
    return pieces.withColumn("block", F.floor(F.rand(11) * max(1, round(n_pieces / BLOCK))).cast("long"))


def _sequence_ids(rows: pa.Table, capacity: int) -> list[int]:
    """The sequence of each piece of a block; a null source or cluster conflicts with nothing."""
    kinds = [[None if v is None else (kind, v) for v in rows[kind].to_pylist()] for kind in ("source", "cluster")]
    conflicts = [tuple(key for key in keys if key) for keys in zip(*kinds)]
    return [(rows["block"][0].as_py() << 32) + b for b in best_fit(rows["size"].to_pylist(), conflicts, capacity)]


def pack_documents(sized: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """A row per piece of a document: ``doc_id``, ``part`` (from 0), ``size`` and the ``sequence_id`` it goes to.

    Reads columns ``doc_id``, ``source``, ``cluster`` and ``length``, in
    characters.  No sequence holds more than ``capacity`` characters, two
    pieces of one source or two of one duplicate cluster.  Every document is
    packed whole: one of no length as an empty piece, one longer than a
    sequence in full pieces and a rest.  A null source or cluster conflicts
    with nothing, a null length counts as 0, and repeated rows are packed like
    others.  An empty table gives no rows.
    """
    ensure_checkpoint_dir(sized.sparkSession)
    room, length = capacity - 1, F.coalesce("length", F.lit(0))
    parts = F.explode(F.sequence(F.lit(0), _n_pieces(length, capacity) - 1)).alias("part")
    size = (F.least(F.col("length") - F.col("part") * room, F.lit(room)) + 1).cast("int").alias("size")
    pieces = sized.select("doc_id", "source", "cluster", length.alias("length"), parts).select("doc_id", "source", "cluster", "part", size).checkpoint()
    kind = pieces.schema["doc_id"].dataType.simpleString()

    def pack(rows: pa.Table) -> pa.Table:
        return rows.select(["doc_id", "part", "size"]).append_column("sequence_id", pa.array(_sequence_ids(rows, capacity), pa.int64()))

    blocks = _in_blocks(pieces, pieces.count())
    return blocks.groupBy("block").applyInArrow(pack, f"doc_id {kind}, part int, size int, sequence_id long")


def packed_sequences(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """A row per sequence: ``sequence_id``, ``n_chars`` and ``pieces``, an array of ``doc_id``, ``part`` and ``text``.

    Packs the rows of a documents table like ``pack_documents``, with equal
    texts as duplicate clusters, and carries the texts along.  A document's
    pieces in order of ``part`` give its whole text; a null text is empty.
    """
    text = F.coalesce("text", F.lit(""))
    n_pieces = docs.agg(F.sum(_n_pieces(F.length(text), capacity))).first()[0] or 0
    cut = F.when(F.length(text) < capacity, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{capacity - 1}}}"), F.lit(0)))
    pieces = docs.select("doc_id", "source", F.xxhash64("text").alias("cluster"), F.posexplode(cut).alias("part", "text"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack(rows: pa.Table) -> pa.Table:
        packed = defaultdict(list)
        for number, size, piece in zip(_sequence_ids(rows, capacity), rows["size"].to_pylist(), rows.select(["doc_id", "part", "text"]).to_pylist()):
            packed[number].append((size, piece))
        held = pa.struct([rows.schema.field(c) for c in ("doc_id", "part", "text")])
        return pa.table(
            {
                "sequence_id": pa.array(packed, pa.int64()),
                "n_chars": pa.array([sum(size for size, _ in found) for found in packed.values()], pa.int64()),
                "pieces": pa.array([[piece for _, piece in found] for found in packed.values()], pa.list_(held)),
            }
        )

    blocks = _in_blocks(pieces.withColumn("size", F.length("text") + 1), n_pieces)
    return blocks.groupBy("block").applyInArrow(pack, f"sequence_id long, n_chars long, pieces array<struct<doc_id: {kind}, part: int, text: string>>")

"""Mixing of document sources in given proportions by weighted fair queueing."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.operators.running import running_totals
from ticklake.plans.catalog import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Words taken from a document at a time; a source ends up at most about so many words from its target.
PACKET = 256


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: Fraction, repeats: int) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with ``target``, the words each source should give.

    Sources in code point order, null last, take ``weights`` in turn and divide
    ``share`` of all words by them.  No target exceeds ``repeats`` times its
    source's size; what is left over goes to the others by weight.

    With the sources that reach their limit first in front, supposing that
    exactly those before some source do so gives a level, in words per unit of
    weight.  The highest of these levels is the one that spends the budget.
    """
    ranked = running_totals(sizes.withColumn("unnamed", F.col("source").isNull()), ["unnamed", "source"], {"rank": F.lit(1)})
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    limits = ranked.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * repeats).alias("most"))
    queued = running_totals(
        limits.withColumn("full_at", F.col("most") / F.col("weight")), ["full_at", "source"], {"spent": F.col("most"), "weighed": F.col("weight")}
    )
    words, weighs = queued.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum("weight"), F.lit(0))).first()
    left = F.lit(float(words * share)) - (F.col("spent") - F.col("most"))
    level = queued.agg(F.max(left / (F.lit(weighs) - F.col("weighed") + F.col("weight")))).first()[0]
    return limits.select("source", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * F.lit(level or 0.0)).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...], share: Fraction = Fraction(1), repeats: int = 1, packet: int = PACKET) -> DataFrame:
    """How many words of every document a mix of all sources takes, and when.

    Returns a row per row of ``docs``: ``doc_id``, ``source``, ``size`` (its
    words), ``source_size``, ``target`` (of its source, see
    ``source_targets``), ``taken`` (words the mix takes, repeats counted) and
    ``turn``, by which the mix is sorted; null if nothing is taken.

    Each source's documents are shuffled by a hash and queue up ``repeats``
    times over, in packets of ``packet`` words, so that a very long document
    doesn't distort its source's share.  A packet's virtual finish time is the
    number of its source's words up to its end, divided by the source's target.
    All packets are sorted by it, and the mix ends where the next one would
    exceed the budget.  So a document at the end of its source may be cut short.

    A null text or one without words has size 0.  A null source is a source of
    its own.  Repeated rows count each time.  Results depend on the rows alone,
    not on how Spark deals them.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "text").alias("shuffled")).checkpoint()
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, repeats)
    budget = int(sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] * share)

    queue = running_totals(sized, ["shuffled", "doc_id", "size"], {"upto": F.col("size"), "place": F.lit(1)}, by=("source",))
    queue = queue.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of", "shuffled")
    last = F.greatest(F.ceil(F.col("size") / packet) - 1, F.lit(0))
    packets = queue.withColumn("again", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))).withColumn("packet", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    end = F.least((F.col("packet") + 1) * packet, F.col("size"))
    served = F.col("again") * F.col("source_size") + F.col("upto") - F.col("size") + end
    timed = packets.withColumns({"words": end - F.col("packet") * packet, "finish": F.coalesce(F.try_divide(served, "target"), F.lit(0.0))})
    sent = running_totals(timed.drop("upto"), ["finish", "source", "place", "again", "packet"], {"total": F.col("words")})
    within = (F.col("total") <= budget) & (F.col("words") > 0)
    return sent.groupBy("doc_id", "source", "place", "size", "source_size", "target").agg(
        F.coalesce(F.sum(F.when(within, F.col("words"))), F.lit(0)).alias("taken"), F.min(F.when(within, F.col("finish"))).alias("turn")
    ).drop("place")

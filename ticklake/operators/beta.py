"""Betas from trades at different times: returns are compared wherever their intervals overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions import clock
from ticklake.operators.running import running_totals

#: Market and ticker prices meet within slots of this length.
SLOT_NS = 60 * clock.NS_PER_SECOND


def price_points(trades: DataFrame) -> DataFrame:
    """One logarithmic price per ticker, New York day and instant: that of the last trade in sequence, the lowest if several."""
    last = F.max(F.struct("seqnum", (-F.col("price")).alias("minus")))
    points = trades.groupBy("ticker", "trade_date", "ts_ns").agg(last.alias("last"))
    return points.select("ticker", "trade_date", "ts_ns", F.log(-F.col("last.minus")).alias("level"))


def _beside_market(points: DataFrame, market: DataFrame) -> DataFrame:
    """``points`` with the market's ``behind`` and ``ahead``: its last price up to each point, and its first from there on.

    Before the market's first price of a day that one is taken, after its last
    one the last.  Prices are ordered within slots only; what lies beyond a
    slot comes from one row per slot.
    """
    slot = clock.floor_div("ts_ns", SLOT_NS).alias("slot")
    known = market.select("trade_date", "ts_ns", slot, F.struct("place", "level").alias("known"))
    ends = known.groupBy("trade_date", "slot").agg(F.min("known").alias("first"), F.max("known").alias("last"))
    slots = points.select("trade_date", slot).distinct().join(ends, ["trade_date", "slot"], "full")
    day = Window.partitionBy("trade_date")
    before = F.last("last", ignorenulls=True).over(day.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    after = F.first("first", ignorenulls=True).over(day.orderBy("slot").rowsBetween(1, Window.unboundedFollowing))
    edges = slots.select("trade_date", "slot", F.coalesce(before, F.min("first").over(day)).alias("before"), F.coalesce(after, F.max("last").over(day)).alias("after"))

    stacked = points.select("*", slot).unionByName(known, allowMissingColumns=True)
    within = Window.partitionBy("trade_date", "slot").orderBy("ts_ns")
    up_to = F.last("known", ignorenulls=True).over(within.rangeBetween(Window.unboundedPreceding, 0))
    from_on = F.first("known", ignorenulls=True).over(within.rangeBetween(0, Window.unboundedFollowing))
    met = stacked.withColumns({"up_to": up_to, "from_on": from_on}).where(F.col("ticker").isNotNull()).join(edges, ["trade_date", "slot"])
    return met.select(*points.columns, F.coalesce("up_to", "before").alias("behind"), F.coalesce("from_on", "after").alias("ahead"))


def overlap_betas(trades: DataFrame) -> DataFrame:
    """Beta of every ticker against the one with the most traded value.

    Successive prices of a day bound an interval with a return.  Each of a
    ticker's intervals is multiplied with all market intervals that it
    overlaps.  These follow each other, so their returns add up to the market's
    change from the first one's start to the last one's end, and no pairs are
    formed.  The sum is divided by the market's squared returns on the days
    with overlaps.
    """
    value = F.sum(F.col("price").cast("decimal(18,8)") * F.col("size").cast("decimal(19,0)"))
    leader = trades.groupBy("ticker").agg(value.alias("value")).orderBy(F.desc("value"), "ticker").first()
    points = price_points(trades)
    market = running_totals(points.where(F.col("ticker") == (leader.ticker if leader else "")).drop("ticker"), ["ts_ns"], {"place": F.lit(1)}, by=("trade_date",))
    met = _beside_market(points, market)
    in_day = Window.partitionBy("ticker", "trade_date").orderBy("ts_ns")
    moves = met.select("ticker", "trade_date", (F.col("level") - F.lag("level").over(in_day)).alias("ret"), F.lag("behind").over(in_day).alias("start"), F.col("ahead").alias("end"))
    crossed = moves.withColumn("pairs", F.col("end.place") - F.col("start.place")).where(F.col("pairs") > 0)
    daily = crossed.groupBy("ticker", "trade_date").agg(F.sum("pairs").alias("pairs"), F.sum(F.col("ret") * (F.col("end.level") - F.col("start.level"))).alias("shared"))
    change = F.col("level") - F.lag("level").over(Window.partitionBy("trade_date").orderBy("ts_ns"))
    squares = market.select("trade_date", change.alias("change")).groupBy("trade_date").agg(F.sum(F.col("change") ** 2).alias("squares"))
    beta = F.when(F.sum("squares") != 0, F.round(F.sum("shared") / F.sum("squares"), 6))
    return daily.join(squares, "trade_date").groupBy("ticker").agg(F.count(F.lit(1)).alias("days"), F.sum("pairs").alias("pairs"), beta.alias("beta"))

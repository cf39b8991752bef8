"""Bars and bursts that follow trading activity instead of the clock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions import clock
from ticklake.operators.running import running_totals

#: Exact price, as written in decimals, and sums of price times size.
PRICE_TYPE, VALUE_TYPE = "decimal(18,8)", "decimal(38,8)"


def activity_bars(trades: DataFrame, sizes: dict[str, tuple[str, int]]) -> DataFrame:
    """Bars that close after a fixed amount; ``sizes`` names each kind's amount, ``size`` or ``value``, and how much of it fills a bar.

    A trade belongs to the bar in which the ticker's total before it lies, so
    a large one may skip bars.  The totals run over a ticker's whole history
    and are found in two steps, so that no ticker has to fit in one task.
    """
    order = ["ts_ns", "seqnum", "price", "size"]
    value = F.col("price").cast(PRICE_TYPE) * F.col("size").cast("decimal(19,0)")
    rows = trades.select("ticker", *order, value.cast(VALUE_TYPE).alias("value"))
    totals = {"upto_size": F.col("size"), "upto_value": F.col("value"), "place": F.lit(1)}
    placed = running_totals(rows, order, totals, by=("ticker",))
    bar = lambda amount, full: F.call_function("div", F.col(f"upto_{amount}") - F.col(amount), F.lit(full).cast("decimal(19,0)"))
    numbers = F.array(*[F.struct(F.lit(kind).alias("kind"), bar(*of).alias("bar")) for kind, of in sizes.items()])
    return placed.withColumn("in", F.explode(numbers)).groupBy("in.kind", "ticker", "in.bar").agg(
        F.min("ts_ns").alias("start_ns"),
        F.max("ts_ns").alias("end_ns"),
        F.min_by("price", "place").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "place").alias("close"),
        F.sum("size").alias("volume"),
        F.sum("value").cast("double").alias("liquidity"),
        F.count(F.lit(1)).alias("count"),
    )


def bursts(trades: DataFrame, gap_ns: int = 10 * clock.NS_PER_SECOND) -> DataFrame:
    """Runs of a ticker's trades on one New York day in which none is more than ``gap_ns`` after the one before.

    Trades in one slot of the clock as long as the gap always belong together.
    They are summed up first, so that only slots are put in order: at most a
    few thousand per ticker and day, however many trades there are.
    """
    at = lambda pick: pick(F.struct("ts_ns", "seqnum", "price"))
    sums = [F.sum("volume").alias("volume"), F.sum("trades").alias("trades"), F.min("first").alias("first"), F.max("last").alias("last")]
    slots = trades.groupBy("ticker", "trade_date", clock.floor_div("ts_ns", gap_ns).alias("slot")).agg(
        F.sum("size").alias("volume"), F.count(F.lit(1)).alias("trades"), at(F.min).alias("first"), at(F.max).alias("last")
    )
    by_time = Window.partitionBy("ticker", "trade_date").orderBy("slot")
    starts = F.coalesce(F.col("first.ts_ns") - F.lag("last.ts_ns").over(by_time) > gap_ns, F.lit(True))
    numbered = slots.withColumn("starts", starts.cast("int")).withColumn("burst", F.sum("starts").over(by_time))
    found = numbered.groupBy("ticker", "trade_date", "burst").agg(*sums)
    pause: Column = F.col("first.ts_ns") - F.lag("last.ts_ns").over(Window.partitionBy("ticker", "trade_date").orderBy("burst"))
    return found.select(
        "ticker",
        "trade_date",
        F.col("first.ts_ns").alias("start_ns"),
        F.col("last.ts_ns").alias("end_ns"),
        "trades",
        "volume",
        F.col("first.price").alias("open"),
        F.col("last.price").alias("close"),
        pause.alias("pause_ns"),
    )

"""Price quantiles of bars, from sketches that merge like the rest of a bar's state.

A sketch holds a few hundred of a bar's prices, each standing for a number of
trades, and all of them in a bar of fewer trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.operators.bars import Level, bucket_of_bucket, bucket_of_trade

#: Accuracy of a sketch: ranks are off by well under one hundredth of a bar's trades.
SIZE = 800


def sketches_from_trades(trades: DataFrame, level: Level, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One sketch per ticker and bar of eligible trades, each trade weighing the same."""
    keyed = trades.select(*extra_keys, "ticker", bucket_of_trade(level, "ts_ns").alias("ts"), "price")
    return keyed.groupBy(*extra_keys, "ticker", "ts").agg(F.count(F.lit(1)).alias("count"), F.kll_sketch_agg_double("price", SIZE).alias("sketch"))


def merge_sketches(sketches: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Merges all sketches of a ticker and bar into one."""
    return sketches.groupBy(*extra_keys, "ticker", "ts").agg(F.sum("count").alias("count"), F.kll_merge_agg_double("sketch", SIZE).alias("sketch"))


def rollup_sketches(sketches: DataFrame, child: Level, parent: Level, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Sketches of a coarser level from those of a finer one."""
    return merge_sketches(sketches.withColumn("ts", bucket_of_bucket(child, parent, "ts")), extra_keys)


def price_quantiles(sketches: DataFrame, quantiles: dict[str, float]) -> DataFrame:
    """Number of trades and the named price quantiles of every bar."""
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in quantiles.items()]
    return merge_sketches(sketches).select("ticker", "ts", "count", *found)

"""Sketch-based summaries: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summaries of ``percentile_approx``; both merge partial
sketches before the shuffle, so a ticker holding a large share of all rows
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions import clock
from ticklake.operators import trades
from ticklake.plans import catalog

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_tickers_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct tickers per New York day over all delivered rows."""
    raw = catalog.trade_prints(spark, root)
    return raw.groupBy(clock.market_date_of_ns("sip_timestamp").alias("trade_date")).agg(
        F.approx_count_distinct("ticker", DISTINCT_RSD).alias("tickers")
    )


APPROX_DISTINCT_TICKERS_PER_DAY_SQL = """
SELECT CAST(timezone('America/New_York', to_timestamp(sip_timestamp // 1000000000)) AS DATE) AS trade_date,
  count(DISTINCT ticker) AS tickers FROM trade_prints GROUP BY ALL"""


def approx_reporting_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 99th percentile of SIP minus participant time per reporting venue."""
    stored = trades.stored_trades(catalog.trade_prints(spark, root), catalog.symbol_rules(spark, root))
    delays = stored.where(F.col("ts_participant_ns").isNotNull()).select(
        "exchange", (F.col("ts_ns") - F.col("ts_participant_ns")).alias("delay_ns")
    )
    q = F.percentile_approx("delay_ns", [0.5, 0.99], QUANTILE_ACCURACY)
    return delays.groupBy("exchange").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "exchange", "rows", F.col("q")[0].cast("long").alias("p50_ns"), F.col("q")[1].cast("long").alias("p99_ns")
    )


def approx_trade_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of eligible trade size per ticker."""
    eligible = trades.eligible_trades(catalog.trade_prints(spark, root), catalog.symbol_rules(spark, root))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return eligible.groupBy("ticker").agg(q.alias("q")).select(
        "ticker", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def approx_top_tickers_by_trades(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Tickers holding at least ``share`` of all eligible trades, with their trade counts.

    Per-ticker counts come from one partially aggregated group-by, which is
    exact and cheaper than a sketch because the symbol universe is small;
    the grand total is one more aggregate of those counts.
    """
    eligible = trades.eligible_trades(catalog.trade_prints(spark, root), catalog.symbol_rules(spark, root))
    counts = eligible.groupBy("ticker").agg(F.count(F.lit(1)).alias("est_trades"))
    total = counts.agg(F.sum("est_trades").alias("total")).withColumn("_k", F.lit(0))
    keyed = counts.withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k")
    return keyed.where(F.col("est_trades") >= F.col("total") * F.lit(share)).select("ticker", "est_trades")

"""Market research on trades and ticker details: order flow, industry indices, and what the test-symbol rules cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.functions import clock
from ticklake.operators import tickers, trades
from ticklake.plans import catalog
from ticklake.plans.sql_common import ELIGIBLE_PREFIX, SNAPSHOT_DAY, TEST_AT_INSTANT, VALID_PREFIX
from ticklake.plans.trade_queries import DAILY_RETURNS_SQL, daily_returns


def securities_lost_to_test_rules(spark: SparkSession, root: str) -> DataFrame:
    """Tickers whose trades a test-symbol rule drops although it covers only part of the ticker.

    ``identified`` tells whether the ticker has a FIGI identifier, which test
    symbols don't, so these are the rules to correct first.
    """
    raw = trades.valid_rows(catalog.trade_prints(spark, root))
    rules = catalog.symbol_rules(spark, root)
    lost = raw.where(rules.at_instant("ticker", "sip_timestamp") & ~rules.with_anchoring(True).at_instant("ticker", "sip_timestamp"))
    day = clock.market_date_of_ns("sip_timestamp")
    totals = lost.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("trades"), F.sum(F.col("size").cast("long")).alias("shares"), F.min(day).alias("first_date"), F.max(day).alias("last_date")
    )
    known = catalog.ticker_details(spark, root).where(F.col("composite_figi") != "").select("ticker", F.lit(True).alias("known")).distinct()
    return totals.join(known, "ticker", "left").withColumn("identified", F.coalesce("known", F.lit(False))).drop("known")


_SUFFIX = r"(p[A-Z]?|(\.WS)?\.[A-Z]|p?\.WD|\.[A-Z]|p?\.[A-Z]?CL|p[A-Z]w|\.EC|\.PP||\.CV||\.[A-Z]CV|p[A-Z]\.(CV|WD)|r|\.U|r?p?w|\.Aw|\.WSw)"
_WHOLE = TEST_AT_INSTANT.format(alias="v").replace("r.regex)", f"'^(' || r.regex || '){_SUFFIX}?$')")
SECURITIES_LOST_TO_TEST_RULES_SQL = f"""{VALID_PREFIX}
SELECT ticker, count(*) AS trades, CAST(sum(shares) AS BIGINT) AS shares, min(trade_date) AS first_date, max(trade_date) AS last_date,
  EXISTS (SELECT 1 FROM ticker_details d WHERE d.ticker = v.ticker AND composite_figi <> '') AS identified
FROM valid v WHERE {TEST_AT_INSTANT.format(alias='v')} AND NOT {_WHOLE} GROUP BY ticker"""


def industry_index_daily(spark: SparkSession, root: str) -> DataFrame:
    """Market-weighted daily return and index level of every industry, starting from 100.

    A ticker's weight is its previous close times the shares outstanding that
    were known on that day.
    """
    details = catalog.ticker_details(spark, root).withColumn("day", clock.file_day("file_name"))
    known = details.groupBy("ticker", "day").agg(F.max("share_class_shares_outstanding").alias("shares"), F.max("sic_code").alias("sic_code"))
    rows = tickers.as_of_details(daily_returns(spark, root), known, "prev_ts", ["shares", "sic_code"])
    weight = F.col("prev_close") * F.col("shares")
    counted = rows.where((F.col("shares") > 0) & (F.col("prev_close") > 0) & F.col("sic_code").isNotNull()).withColumn("weight", weight)
    daily = counted.groupBy("ts", "sic_code").agg(
        F.count(F.lit(1)).alias("tickers"), F.sum("weight").alias("market_value"), (F.sum(F.col("ret") * F.col("weight")) / F.sum("weight")).alias("ret")
    )
    so_far = Window.partitionBy("sic_code").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("index_level", 100 * F.product(1 + F.col("ret")).over(so_far))


INDUSTRY_INDEX_DAILY_SQL = f"""
WITH returns AS ({DAILY_RETURNS_SQL}),
s AS (SELECT ticker, {SNAPSHOT_DAY} AS day, max(share_class_shares_outstanding) AS shares, max(sic_code) AS sic_code FROM ticker_details GROUP BY ALL),
w AS (SELECT r.ts, s.sic_code, r.ret, r.prev_close * s.shares AS weight FROM returns r ASOF JOIN s ON r.ticker = s.ticker AND r.prev_ts >= s.day
      WHERE s.shares > 0 AND s.sic_code IS NOT NULL AND r.prev_close > 0),
d AS (SELECT ts, sic_code, count(*) AS tickers, sum(weight) AS market_value, sum(ret * weight) / sum(weight) AS ret FROM w GROUP BY ALL)
SELECT *, 100 * product(1 + ret) OVER (PARTITION BY sic_code ORDER BY ts) AS index_level FROM d"""


def order_flow_imbalance(spark: SparkSession, root: str) -> DataFrame:
    """Buyer- and seller-initiated volume per ticker and day by the tick rule.

    A trade above the last different price was bought, one below sold.  Only
    the prices of one ticker's trading day are ordered at a time.
    """
    eligible = trades.eligible_trades(catalog.trade_prints(spark, root), catalog.symbol_rules(spark, root))
    day = Window.partitionBy("ticker", "trade_date").orderBy("ts_ns", "seqnum", "price")
    change = F.signum(F.col("price") - F.lag("price").over(day))
    moved = eligible.select("ticker", "trade_date", "ts_ns", "seqnum", "price", "size").withColumn("change", F.when(change != 0, change))
    side = moved.withColumn("side", F.coalesce(F.last("change", ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0.0)))
    volume = lambda which: F.sum(F.when(F.col("side") == which, F.col("size")).otherwise(0)).cast("long")
    sums = side.groupBy("ticker", "trade_date").agg(volume(1).alias("buy_volume"), volume(-1).alias("sell_volume"), volume(0).alias("unclassified_volume"))
    return sums.withColumn("imbalance", F.try_divide(F.col("buy_volume") - F.col("sell_volume"), F.col("buy_volume") + F.col("sell_volume")))


ORDER_FLOW_IMBALANCE_SQL = f"""{ELIGIBLE_PREFIX},
c AS (SELECT *, nullif(sign(price - lag(price) OVER w), 0) AS change FROM eligible
      WINDOW w AS (PARTITION BY ticker, trade_date ORDER BY sip_timestamp, sequence_number, price)),
s AS (SELECT *, last_value(change IGNORE NULLS) OVER (PARTITION BY ticker, trade_date ORDER BY sip_timestamp, sequence_number, price
        ROWS UNBOUNDED PRECEDING) AS side FROM c),
v AS (SELECT ticker, trade_date, CAST(coalesce(sum(shares) FILTER (side = 1), 0) AS BIGINT) AS buy_volume,
        CAST(coalesce(sum(shares) FILTER (side = -1), 0) AS BIGINT) AS sell_volume,
        CAST(coalesce(sum(shares) FILTER (side IS NULL), 0) AS BIGINT) AS unclassified_volume FROM s GROUP BY ALL)
SELECT *, (buy_volume - sell_volume) / nullif(buy_volume + sell_volume, 0) AS imbalance FROM v"""

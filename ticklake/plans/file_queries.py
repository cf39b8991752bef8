"""Landing-folder bookkeeping: manifests, pending loads and day coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions import clock
from ticklake.plans import catalog
from ticklake.sources import landing


def _listing(spark, root):
    return catalog.table(spark, root, "landing_files")


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Delivered gzipped CSV files with size, day from the name and kind by folder."""
    return landing.manifest(_listing(spark, root))


_NAME = "regexp_extract(path, '[^/]*$', 0)"
_TRADE_FILES = f"""
SELECT path, {_NAME} AS file_name,
  TRY_CAST(CASE WHEN regexp_full_match(substr({_NAME}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
           THEN substr({_NAME}, 1, 10) END AS DATE) AS day, length,
  list_filter(list_slice(string_split(path, '/'), 1, len(string_split(path, '/')) - 1),
              lambda d: d IN ('trades', 'tickers'))[-1] AS kind
FROM landing_files WHERE {_NAME} LIKE '%.csv.gz'"""

FILE_MANIFEST_SQL = _TRADE_FILES


def pending_trade_files(spark: SparkSession, root: str) -> DataFrame:
    """Trade files whose day is not yet loaded into the trades table, in name order."""
    return landing.pending_files(_listing(spark, root), catalog.table(spark, root, "loaded_partitions"), "trades", "trades")


PENDING_TRADE_FILES_SQL = f"""
WITH m AS ({_TRADE_FILES})
SELECT path, file_name, day, length FROM m
WHERE kind = 'trades' AND day IS NOT NULL
  AND day NOT IN (SELECT partition_day FROM loaded_partitions WHERE table_name = 'trades')"""


def pending_ticker_files(spark: SparkSession, root: str) -> DataFrame:
    """Ticker snapshot files whose day is not yet loaded; compared by day, not by year."""
    return landing.pending_files(_listing(spark, root), catalog.table(spark, root, "loaded_partitions"), "tickers", "tickers")


PENDING_TICKER_FILES_SQL = f"""
WITH m AS ({_TRADE_FILES})
SELECT path, file_name, day, length FROM m
WHERE kind = 'tickers' AND day IS NOT NULL
  AND day NOT IN (SELECT partition_day FROM loaded_partitions WHERE table_name = 'tickers')"""


def trade_day_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per day: trade files listed for it and trade rows delivered in files of that day."""
    listed = (
        landing.delivered_files(_listing(spark, root), "trades").groupBy("day").agg(F.count(F.lit(1)).alias("listed"))
    )
    rows = (
        catalog.trade_prints(spark, root)
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(clock.file_day("file_name").alias("day"), "rows")
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.sum("rows").cast("long").alias("rows"))
    )
    both = listed.join(rows, "day", "full_outer")
    return both.select(
        "day", F.coalesce("listed", F.lit(0)).cast("long").alias("listed"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


TRADE_DAY_COVERAGE_SQL = f"""
WITH m AS ({_TRADE_FILES}),
l AS (SELECT day, count(*) AS listed FROM m WHERE kind = 'trades' AND day IS NOT NULL GROUP BY day),
r AS (SELECT CAST(substr(file_name, 1, 10) AS DATE) AS day, count(*) AS rows FROM trade_prints GROUP BY ALL)
SELECT coalesce(l.day, r.day) AS day, coalesce(listed, 0) AS listed, coalesce(rows, 0) AS rows
FROM l FULL OUTER JOIN r ON l.day = r.day"""

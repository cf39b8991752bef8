"""Queries over a store's life: compaction, redelivered files and what a load rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.operators import bars, price_sketches
from ticklake.plans import catalog, loads
from ticklake.plans.sql_common import ELIGIBLE_PREFIX, VALID_PREFIX, bars_sql
from ticklake.plans.stored_queries import BUILD_BAR_CASCADE_SQL, cascade_bars, load_all, new_store
from ticklake.schemas import BAR_STATE_COLUMNS
from ticklake.sources.store import Store


def _redelivered(sql: str) -> str:
    """A statement over trade prints, read over what the redelivered files leave of them."""
    latest = """(
    SELECT * FROM trade_prints WHERE file_name NOT IN (SELECT file_name FROM trade_redeliveries)
    UNION ALL BY NAME SELECT * FROM trade_redeliveries)"""
    return sql.replace("FROM trade_prints", f"FROM {latest}")


def compact_all_levels(spark: SparkSession, root: str) -> DataFrame:
    """Stored bar state of all levels, one row per key, after every level's partial rows were compacted."""
    store = load_all(spark, root, "compact-all")
    store.compact()
    levels = [
        store.read_state(lv.name).select(F.lit(lv.name).alias("resolution"), "ticker", bars.ts_as_instant(lv, "ts").alias("ts"), *BAR_STATE_COLUMNS[2:])
        for lv in bars.LEVELS
    ]
    state = levels[0]
    for level in levels[1:]:
        state = state.unionByName(level)
    return state.withColumns({"liquidity": F.col("liquidity").cast("double"), **{key: bars.position_number(key) for key in ("open_key", "close_key")}})


_KEY = "CAST(sip_timestamp AS HUGEINT) * 10000000000000000000 + sequence_number"
COMPACT_ALL_LEVELS_SQL = BUILD_BAR_CASCADE_SQL.replace("max(price) AS high", f"CAST(min({_KEY}) AS DECIMAL(38,0)) AS open_key, max(price) AS high").replace(
    "CAST(sum(shares) AS BIGINT) AS volume", f"CAST(max({_KEY}) AS DECIMAL(38,0)) AS close_key, CAST(sum(shares) AS BIGINT) AS volume"
)
COMPACT_ALL_LEVELS_SQL = f"SELECT * EXCLUDE (vwap) FROM ({COMPACT_ALL_LEVELS_SQL})"


def reload_changed_file(spark: SparkSession, root: str) -> DataFrame:
    """Day bars after some files were delivered again with other rows, which replace all earlier ones."""
    store, rules = load_all(spark, root, "changed"), catalog.symbol_rules(spark, root)
    loads.load_trades(store, catalog.table(spark, root, "trade_redeliveries"), rules, replace=True)
    return store.read_bars("1d")


RELOAD_CHANGED_FILE_SQL = _redelivered(ELIGIBLE_PREFIX + bars_sql("trade_date"))


def compact_and_reload_store(spark: SparkSession, root: str) -> DataFrame:
    """Bars of all levels after loads, compactions and reloads in turn.

    Half of the files are loaded and compacted.  A writer that was open before
    then loads the rest, one compacted file is loaded again as it was, the
    redelivered files replace theirs, and everything is compacted once more.
    """
    raw, rules = catalog.trade_prints(spark, root), catalog.symbol_rules(spark, root)
    store = new_store(spark, "upkeep")
    earlier_writer = Store(spark, store.root)
    names = [r.file_name for r in raw.select("file_name").distinct().orderBy("file_name").collect()]
    middle = names[len(names) // 2]
    loads.load_trades(store, raw.where(F.col("file_name") < middle), rules)
    store.compact()
    loads.load_trades(earlier_writer, raw.where(F.col("file_name") >= middle), rules)
    loads.load_trades(store, raw.where(F.col("file_name") == names[0]), rules, replace=True)
    loads.load_trades(store, catalog.table(spark, root, "trade_redeliveries"), rules, replace=True)
    store.compact()
    return cascade_bars(store)


COMPACT_AND_RELOAD_STORE_SQL = _redelivered(BUILD_BAR_CASCADE_SQL)


def quarantine_counts_after_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per delivered file and reason: those in quarantine beside those that the load reports."""
    store = new_store(spark, "quarantine-counts")
    report = loads.load_trades(store, catalog.trade_prints(spark, root), catalog.symbol_rules(spark, root), levels=[])
    told = spark.createDataFrame([(*key, n) for key, n in report.rejected.items()], "file_name string, reason string, reported long")
    found = store.read_quarantine().groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("quarantined"))
    return found.join(told, ["file_name", "reason"], "full").select(
        "file_name", "reason", F.coalesce("quarantined", F.lit(0)).alias("quarantined"), F.coalesce("reported", F.lit(0)).alias("reported")
    )


QUARANTINE_COUNTS_AFTER_INGEST_SQL = (
    VALID_PREFIX
    + """, rejected AS (
  SELECT file_name, CASE
    WHEN NOT (exchange BETWEEN 0 AND 21 OR exchange = 62) THEN 'exchange'
    WHEN NOT (trf_id IS NULL OR trf_id BETWEEN 0 AND 21 OR trf_id = 62) THEN 'trf_id'
    WHEN NOT tape BETWEEN 1 AND 3 THEN 'tape' ELSE 'conditions' END AS reason
  FROM (SELECT * FROM trade_prints EXCEPT ALL SELECT * EXCLUDE (conds, trade_date, shares, file_date) FROM valid))
SELECT file_name, reason, count(*) AS quarantined, count(*) AS reported FROM rejected GROUP BY ALL"""
)


def sync_changed_files(spark: SparkSession, root: str) -> DataFrame:
    """What changed in the landing folder since everything was loaded, after those files alone were loaded again.

    The folder holds the redelivered files in place of the first ones.
    """
    raw, again, rules = catalog.trade_prints(spark, root), catalog.table(spark, root, "trade_redeliveries"), catalog.symbol_rules(spark, root)
    store = new_store(spark, "sync")
    loads.load_trades(store, raw, rules, contents=True)
    return loads.sync_trades(store, latest_delivery(raw, again), rules)


def latest_delivery(first: DataFrame, again: DataFrame) -> DataFrame:
    """All rows of the files delivered again, and those of the first delivery of all other files."""
    return first.join(again.select("file_name").distinct(), "file_name", "left_anti").unionByName(again)


_RAW = "ticker, conditions, correction, exchange, id, participant_timestamp, price, sequence_number, sip_timestamp, size, tape, trf_id, trf_timestamp"
_SAME_TEXT = _RAW.replace("ticker", "nullif(ticker, '') AS ticker").replace("conditions", "nullif(conditions, '') AS conditions").replace(" id", " nullif(id, '') AS id")
SYNC_CHANGED_FILES_SQL = f"""
WITH a AS (SELECT file_name, {_SAME_TEXT} FROM trade_prints),
b AS (SELECT file_name, {_SAME_TEXT} FROM trade_redeliveries
      UNION ALL SELECT * FROM a WHERE file_name NOT IN (SELECT file_name FROM trade_redeliveries)),
removed AS (SELECT file_name, count(*) AS n FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b) GROUP BY ALL),
added AS (SELECT file_name, count(*) AS n FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a) GROUP BY ALL)
SELECT f.file_name, CASE WHEN f.file_name NOT IN (SELECT file_name FROM a) THEN 'loaded'
    WHEN r.n IS NULL AND d.n IS NULL THEN 'unchanged' ELSE 'replaced' END AS action,
  coalesce(r.n, 0) AS rows_removed, coalesce(d.n, 0) AS rows_added
FROM (SELECT DISTINCT file_name FROM b) f LEFT JOIN removed r USING (file_name) LEFT JOIN added d USING (file_name)"""


def bar_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """The 5 %, 50 % and 95 % price quantiles of every bar at all levels, from sketches stored per load."""
    store = new_store(spark, "quantiles")
    loads.load_trades(store, catalog.trade_prints(spark, root), catalog.symbol_rules(spark, root), levels=[], quantiles=True)
    found = None
    for lv in bars.LEVELS:
        level = price_sketches.price_quantiles(store.read_sketches(lv.name), {"p05": 0.05, "p50": 0.5, "p95": 0.95})
        rows = level.withColumn("ts", bars.ts_as_instant(lv, "ts")).select(F.lit(lv.name).alias("resolution"), "*")
        found = rows if found is None else found.unionByName(rows)
    return found

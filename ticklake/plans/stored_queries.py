"""Queries over stored tables: the bar cascade, roll-ups, compaction, refreshes, reloads and reads.

Each query loads the trade prints into a fresh store under the session's
shared folder, as the load jobs do in production, and then reads the stored
state back.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.codes import MARKET_TZ
from ticklake.functions import clock
from ticklake.operators import bars
from ticklake.plans import catalog, loads
from ticklake.plans.bar_queries import BARS_1D_SQL, BARS_1M_SQL
from ticklake.plans.sql_common import BUCKET_SQL, ELIGIBLE_PREFIX, NONTEST_PREFIX, bars_sql
from ticklake.schemas import BAR_COLUMNS, BAR_STATE_COLUMNS
from ticklake.sources.store import FILE, TRADES, Store


def new_store(spark: SparkSession, label: str) -> Store:
    return Store(spark, catalog.new_work_dir(spark, label))


def load_all(spark: SparkSession, root: str, label: str, levels=None) -> Store:
    """A fresh store holding every delivered trade file of ``root``."""
    store = new_store(spark, label)
    loads.load_trades(store, catalog.trade_prints(spark, root), catalog.symbol_rules(spark, root), levels)
    return store


def cascade_bars(store: Store, levels=None) -> DataFrame:
    """Finished bars of every stored level, ``ts`` as the bucket's start instant."""
    parts = []
    for name in levels or bars.LEVEL_NAMES:
        lv = bars.level(name)
        finished = store.read_bars(name)
        parts.append(
            finished.select(
                F.lit(name).alias("resolution"),
                "ticker",
                bars.ts_as_instant(lv, "ts").alias("ts"),
                *BAR_COLUMNS[2:],
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_bar_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Stores bar state at all six levels, each from the one below, and reads every level back."""
    return cascade_bars(load_all(spark, root, "cascade"))


def _instant_bucket(level: str) -> str:
    b = BUCKET_SQL[level]
    if level in ("1s", "1m", "30m"):
        return b
    return f"timezone('America/New_York', CAST({b} AS TIMESTAMP))"


BUILD_BAR_CASCADE_SQL = ELIGIBLE_PREFIX + " " + " UNION ALL ".join(
    f"SELECT '{lv}' AS resolution, * FROM ({bars_sql(_instant_bucket(lv))})" for lv in bars.LEVEL_NAMES
)


def sql_bar_views(spark: SparkSession, root: str) -> DataFrame:
    """Finished bars of all six levels read through their named SQL views (agg1s ... agg1y)."""
    store = load_all(spark, root, "views")
    views = store.register_views()
    selects = []
    for name in bars.LEVEL_NAMES:
        view = views[name]
        ts = "ts" if bars.level(name).intraday else "make_timestamp(year(ts), month(ts), day(ts), 0, 0, 0, 'America/New_York')"
        selects.append(
            f"SELECT '{view}' AS resolution, ticker, CAST({ts} AS TIMESTAMP) AS ts, open, high, low, close, "
            f"volume, liquidity, vwap, count FROM {view}"
        )
    return spark.sql(" UNION ALL ".join(selects))


SQL_BAR_VIEWS_SQL = ELIGIBLE_PREFIX + " " + " UNION ALL ".join(
    f"SELECT '{bars.VIEW_NAMES[lv]}' AS resolution, * FROM ({bars_sql(_instant_bucket(lv))})" for lv in bars.LEVEL_NAMES
)


def rollup_bars_from_state(spark: SparkSession, root: str) -> DataFrame:
    """Day bars merged from stored one-minute state, without rereading trades."""
    store = load_all(spark, root, "rollup", levels=["1m"])
    minute = store.read_state("1m").select(*BAR_STATE_COLUMNS)
    return bars.finish(bars.rollup(minute, bars.level("1m"), bars.level("1d")))


ROLLUP_BARS_FROM_STATE_SQL = BARS_1D_SQL


def finalize_bar_state(spark: SparkSession, root: str) -> DataFrame:
    """Finished minute bars merged from partial states written separately per delivered file."""
    store = load_all(spark, root, "finalize", levels=["1m"])
    return store.read_bars("1m")


FINALIZE_BAR_STATE_SQL = BARS_1M_SQL


def compact_bar_state(spark: SparkSession, root: str) -> DataFrame:
    """Minute state rewritten to one row per ticker and minute in a new folder that readers switch to."""
    store = load_all(spark, root, "compact", levels=["1m"])
    store.compact_state("1m")
    state = store.read_state("1m").withColumns({key: bars.position_number(key) for key in ("open_key", "close_key")})
    return state.select("ticker", "ts", "open", "open_key", "high", "low", "close", "close_key", "volume", "count")


COMPACT_BAR_STATE_SQL = ELIGIBLE_PREFIX + """
SELECT ticker, to_timestamp(sip_timestamp // 60000000000 * 60) AS ts,
  arg_min(price, CAST(sip_timestamp AS HUGEINT) * 10000000000000000000 + sequence_number) AS open,
  CAST(min(CAST(sip_timestamp AS HUGEINT) * 10000000000000000000 + sequence_number) AS DECIMAL(38,0)) AS open_key,
  max(price) AS high, min(price) AS low,
  arg_max(price, CAST(sip_timestamp AS HUGEINT) * 10000000000000000000 + sequence_number) AS close,
  CAST(max(CAST(sip_timestamp AS HUGEINT) * 10000000000000000000 + sequence_number) AS DECIMAL(38,0)) AS close_key,
  CAST(sum(shares) AS BIGINT) AS volume, count(*) AS count
FROM eligible GROUP BY ALL"""


def refresh_bars_incremental(spark: SparkSession, root: str, split_day: dt.date = dt.date(2023, 9, 1)) -> DataFrame:
    """Day bars after loading files before ``split_day`` and then refreshing from the remaining files only."""
    raw, rules = catalog.trade_prints(spark, root), catalog.symbol_rules(spark, root)
    store, early = new_store(spark, "refresh"), clock.file_day("file_name") < F.lit(split_day)
    loads.load_trades(store, raw.where(early), rules)
    loads.load_trades(store, raw.where(~early), rules)
    return store.read_bars("1d")


REFRESH_BARS_INCREMENTAL_SQL = BARS_1D_SQL


def merge_late_trades(spark: SparkSession, root: str) -> DataFrame:
    """Minute bars after folding late-delivered trades into state built from on-time trades."""
    raw, rules, store = catalog.trade_prints(spark, root), catalog.symbol_rules(spark, root), new_store(spark, "late")
    on_time = F.coalesce(clock.file_day("file_name") == clock.market_date_of_ns("sip_timestamp"), F.lit(False))
    for name, some in (("on_time", on_time), ("late", ~on_time)):
        run = loads.store_rows(store, raw.where(some).withColumn("batch", F.lit(name)), rules, ["1m"])
        store.commit(spark.createDataFrame([(TRADES, name, None, FILE, f"{name}~{run}")], "relation string, batch string, day date, origin string, load string"))
    return store.read_bars("1m")


MERGE_LATE_TRADES_SQL = BARS_1M_SQL


def reload_trade_day(spark: SparkSession, root: str, file_name: str = "2023-05-17.csv.gz") -> DataFrame:
    """Day bars after every file is loaded and then ``file_name`` is delivered again and reloaded."""
    raw = catalog.trade_prints(spark, root)
    rules = catalog.symbol_rules(spark, root)
    store = new_store(spark, "reload")
    loads.load_trades(store, raw, rules)
    loads.load_trades(store, raw.where(F.col("file_name") == file_name), rules, replace=True)
    return store.read_bars("1d")


RELOAD_TRADE_DAY_SQL = BARS_1D_SQL


def replay_bar_batch(spark: SparkSession, root: str, file_name: str = "2023-11-06.csv.gz") -> DataFrame:
    """Minute bars after the bar batch of ``file_name`` is applied a second time under its own identity."""
    raw = catalog.trade_prints(spark, root)
    rules = catalog.symbol_rules(spark, root)
    store = new_store(spark, "replay")
    loads.load_trades(store, raw, rules)
    loads.load_trades(store, raw.where(F.col("file_name") == file_name), rules, replace=True)
    return store.read_bars("1m")


REPLAY_BAR_BATCH_SQL = BARS_1M_SQL


# ---------------------------------------------------------------- stored tables


def ingest_trade_files(spark: SparkSession, root: str) -> DataFrame:
    """The trades table after loading every delivered file into an empty store."""
    store = load_all(spark, root, "ingest", levels=[])
    return store.read_trades().drop("load")


INGEST_TRADE_FILES_SQL = NONTEST_PREFIX + """
SELECT sequence_number AS seqnum, tape,
  CASE WHEN regexp_full_match(id, '[0-9]+')
        AND (length(ltrim(id, '0')) < 20
             OR (length(ltrim(id, '0')) = 20 AND ltrim(id, '0') <= '18446744073709551615'))
       THEN CAST(CASE WHEN ltrim(id, '0') = '' THEN '0' ELSE ltrim(id, '0') END AS DECIMAL(20,0))
       ELSE CAST(CAST(('0x' || substr(md5(id), 1, 16)) AS UBIGINT) AS DECIMAL(20,0)) END AS id,
  ticker,
  to_timestamp(0) + to_microseconds(sip_timestamp // 1000) AS ts,
  sip_timestamp AS ts_ns,
  CASE WHEN coalesce(participant_timestamp, 0) = 0 THEN NULL
       ELSE to_timestamp(0) + to_microseconds(participant_timestamp // 1000) END AS ts_participant,
  CASE WHEN coalesce(participant_timestamp, 0) = 0 THEN NULL ELSE participant_timestamp END AS ts_participant_ns,
  CASE WHEN coalesce(trf_timestamp, 0) = 0 THEN NULL
       ELSE to_timestamp(0) + to_microseconds(trf_timestamp // 1000) END AS ts_trf,
  CASE WHEN coalesce(trf_timestamp, 0) = 0 THEN NULL ELSE trf_timestamp END AS ts_trf_ns,
  price, shares AS size, conds AS conditions,
  CAST(coalesce(correction, 0) AS SMALLINT) AS correction, exchange,
  CAST(coalesce(trf_id, 0) AS SMALLINT) AS trf, trade_date
FROM nontest"""


# The trades table reduced to the columns a restarted or streamed load is compared on.
INGEST_TRADE_FILES_COLUMNS_SQL = f"""
SELECT ticker, ts_ns, seqnum, price, size, trade_date FROM ({INGEST_TRADE_FILES_SQL})"""


TICKER_COLUMNS_OUT = ["ts", "ticker", "active", "name", "list_date", "description", "sic_code", "total_employees", "share_class_shares_outstanding"]


def ingest_ticker_files(spark: SparkSession, root: str) -> DataFrame:
    """The tickers table after loading every snapshot file into an empty store."""
    store = new_store(spark, "tickers")
    loads.load_tickers(store, catalog.ticker_details(spark, root), catalog.symbol_rules(spark, root))
    return store.read_tickers().select(*TICKER_COLUMNS_OUT)


INGEST_TICKER_FILES_SQL = """
WITH p AS (SELECT *, CAST(substr(file_name, 1, 10) AS DATE) AS day FROM ticker_details)
SELECT day AS ts, ticker, active, name, list_date, description, sic_code, total_employees, share_class_shares_outstanding
FROM p WHERE NOT EXISTS (
    SELECT 1 FROM symbol_rules r
    WHERE regexp_matches(p.ticker, r.regex)
      AND (r.after_day IS NULL OR p.day > r.after_day)
      AND (r.before_day IS NULL OR p.day < r.before_day))"""


def trades_in_range(store: Store, ticker: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Stored trades of one ticker with ``start <= ts < end``, pruned to the trade dates it spans."""
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    start_ns, end_ns = ((t - epoch) // dt.timedelta(microseconds=1) * 1000 for t in (start, end))
    market = ZoneInfo(MARKET_TZ)
    first_day, last_day = start.astimezone(market).date(), end.astimezone(market).date()
    stored = store.read_trades().where(F.col("trade_date").between(F.lit(first_day), F.lit(last_day)))
    return stored.where((F.col("ticker") == ticker) & (F.col("ts_ns") >= start_ns) & (F.col("ts_ns") < end_ns))


def ticker_trades_in_range(
    spark: SparkSession,
    root: str,
    ticker: str = "KVX",
    start: dt.datetime = dt.datetime(2023, 11, 3, 13, 30, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2023, 11, 6, 21, 0, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """One ticker's stored trades in a time range (here across a weekend and the end of daylight saving)."""
    store = load_all(spark, root, "range", levels=[])
    found = trades_in_range(store, ticker, start, end)
    return found.select("seqnum", "ts_ns", "price", "size", "exchange", "conditions", "trade_date")


TICKER_TRADES_IN_RANGE_SQL = NONTEST_PREFIX + """
SELECT sequence_number AS seqnum, sip_timestamp AS ts_ns, price, shares AS size, exchange, conds AS conditions, trade_date
FROM nontest WHERE ticker = 'KVX' AND sip_timestamp >= 1699018200000000000 AND sip_timestamp < 1699304400000000000"""


def minute_bars_on_day(store: Store, ticker: str, day: dt.date) -> DataFrame:
    """One ticker's finished minute bars of one New York day, reading only that day's state partition."""
    state = store.read_state("1m").where((F.col("day") == F.lit(day)) & (F.col("ticker") == ticker))
    return bars.read_bars(state.select(*BAR_STATE_COLUMNS))


def ticker_minute_bars_on_day(
    spark: SparkSession, root: str, ticker: str = "KVX", day: dt.date = dt.date(2024, 3, 11)
) -> DataFrame:
    """Finished minute bars of one ticker on one New York day, pre-market and after-hours included."""
    store = load_all(spark, root, "minutes", levels=["1m"])
    return minute_bars_on_day(store, ticker, day)


TICKER_MINUTE_BARS_ON_DAY_SQL = ELIGIBLE_PREFIX + bars_sql(
    BUCKET_SQL["1m"], "eligible WHERE ticker = 'KVX' AND trade_date = DATE '2024-03-11'"
)

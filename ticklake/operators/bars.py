"""Open/high/low/close, volume and VWAP bars kept as mergeable state.

A bar state row holds, per ticker and bucket, measures that merge
associatively: the first and last price with the order key of the trade that
set them, the highest and lowest price, the share volume, the traded value and
the trade count.  The same merge therefore serves roll-up to a coarser
resolution, late trades, separate loads of one bucket and reading finished
bars.  VWAP is never stored; it is traded value over volume at read time.

The order key of a trade is its position in time, a struct of SIP time and
sequence number, by which open and close are decided at every level.  With a
struct key Spark groups by sorting, one bar after the other: a task then holds
its rows once, where a hash aggregate holds them several times over.  Traded
value is summed in ``decimal(38,6)``, which is exact for prices of up to six
decimals and makes results independent of merge order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions import clock
from ticklake.schemas import BAR_COLUMNS, BAR_STATE_COLUMNS

KEY_TYPE = "decimal(38,0)"
POSITION_TYPE = "struct<ts_ns: bigint, seqnum: bigint>"
LIQUIDITY_TYPE = "decimal(38,6)"
PRICE_TYPE = "decimal(18,6)"
_SEQ_SPAN = 10**19


@dataclass(frozen=True)
class Level:
    """One bar resolution.

    ``seconds`` is set for fixed-length intraday buckets (timestamp key);
    ``unit`` for calendar buckets of New York dates (date key).
    ``partition`` names how stored state of the level is partitioned.
    """

    name: str
    seconds: int | None
    unit: str | None
    partition: str | None

    @property
    def intraday(self) -> bool:
        return self.seconds is not None


LEVELS = [
    Level("1s", 1, None, "day"),
    Level("1m", 60, None, "day"),
    Level("30m", 1800, None, "month"),
    Level("1d", None, "day", "year"),
    Level("1mo", None, "month", None),
    Level("1y", None, "year", None),
]
LEVEL_NAMES = [lv.name for lv in LEVELS]
BY_NAME = {lv.name: lv for lv in LEVELS}
# Name of the SQL view of each level's finished bars.
VIEW_NAMES = {"1s": "agg1s", "1m": "agg1m", "30m": "agg30m", "1d": "agg1d", "1mo": "agg1mo", "1y": "agg1y"}


def level(name: str) -> Level:
    return BY_NAME[name]


def position(ts_ns="ts_ns", seqnum="seqnum") -> Column:
    """Position of a trade in time: SIP nanoseconds, then sequence number; null if either is."""
    return F.when(F.col(ts_ns).isNotNull() & F.col(seqnum).isNotNull(), F.struct(F.col(ts_ns).alias("ts_ns"), F.col(seqnum).alias("seqnum")))


def position_number(name: str) -> Column:
    """The position in column ``name`` as one number, ``order_key``."""
    return order_key(F.col(name)["ts_ns"], F.col(name)["seqnum"])


def order_key(ts_ns="ts_ns", seqnum="seqnum") -> Column:
    """Position of a trade in time as one number, ``ts_ns * 10^19 + seqnum``."""
    ts_ns = F.col(ts_ns) if isinstance(ts_ns, str) else ts_ns
    seqnum = F.col(seqnum) if isinstance(seqnum, str) else seqnum
    return (ts_ns.cast(KEY_TYPE) * F.lit(str(_SEQ_SPAN)).cast(KEY_TYPE) + seqnum.cast(KEY_TYPE)).cast(KEY_TYPE)


def bucket_of_trade(lv: Level, ts_ns="ts_ns") -> Column:
    """Bucket start of a trade at a level: an instant below a day, a New York date above."""
    if lv.intraday:
        return clock.floor_seconds(ts_ns, lv.seconds)
    day = clock.market_date_of_ns(ts_ns)
    return _calendar_bucket(lv, day)


def _calendar_bucket(lv: Level, day: Column) -> Column:
    if lv.unit == "day":
        return day
    return F.trunc(day, lv.unit)


def bucket_of_bucket(child: Level, parent: Level, ts="ts") -> Column:
    """Bucket of the coarser level ``parent`` holding a ``child`` bucket start."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    if parent.intraday:
        if not child.intraday or parent.seconds % child.seconds:
            raise ValueError(f"cannot roll {child.name} up to {parent.name}")
        secs = F.unix_seconds(ts)
        return F.timestamp_seconds(clock.floor_div(secs, parent.seconds) * F.lit(parent.seconds))
    day = clock.market_date_of_ts(ts) if child.intraday else ts
    return _calendar_bucket(parent, day)


def state_from_trades(trades: DataFrame, lv: Level, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Partial bars of one level from stored-schema trades (already eligible).

    ``extra_keys`` adds grouping columns, such as a load batch, so that each
    group keeps its own partial state.
    """
    keyed = trades.select(
        *extra_keys,
        F.col("ticker"),
        bucket_of_trade(lv, "ts_ns").alias("ts"),
        F.col("price"),
        position("ts_ns", "seqnum").alias("k"),
        F.col("size").cast("long").alias("size"),
        (F.col("price").cast(PRICE_TYPE) * F.col("size").cast("long")).alias("value"),
    )
    return keyed.groupBy("ticker", "ts", *extra_keys).agg(
        F.min_by("price", "k").alias("open"),
        F.min("k").alias("open_key"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "k").alias("close"),
        F.max("k").alias("close_key"),
        F.sum("size").cast("long").alias("volume"),
        F.sum("value").cast(LIQUIDITY_TYPE).alias("liquidity"),
        F.count(F.lit(1)).alias("count"),
    ).select(*extra_keys, *BAR_STATE_COLUMNS)


def _merge_aggs():
    return [
        F.min_by("open", "open_key").alias("open"),
        F.min("open_key").alias("open_key"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "close_key").alias("close"),
        F.max("close_key").alias("close_key"),
        F.sum("volume").cast("long").alias("volume"),
        F.sum("liquidity").cast(LIQUIDITY_TYPE).alias("liquidity"),
        F.sum("count").cast("long").alias("count"),
    ]


def merge_state(state: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Merges partial state rows of one level into one row per (ticker, ts)."""
    return state.groupBy("ticker", "ts", *extra_keys).agg(*_merge_aggs()).select(*extra_keys, *BAR_STATE_COLUMNS)


def rollup(state: DataFrame, child: Level, parent: Level, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """State of a coarser level from the state of a finer one, without rereading trades."""
    rebucketed = state.withColumn("ts", bucket_of_bucket(child, parent, "ts"))
    return merge_state(rebucketed, extra_keys)


def finish(state: DataFrame) -> DataFrame:
    """Finished bars of merged state: measures plus VWAP (null when volume is 0)."""
    liquidity = F.col("liquidity").cast("double")
    vwap = F.when(F.col("volume") != 0, liquidity / F.col("volume").cast("double"))
    return state.select(
        "ticker",
        "ts",
        "open",
        "high",
        "low",
        "close",
        "volume",
        liquidity.alias("liquidity"),
        vwap.alias("vwap"),
        "count",
    )


def read_bars(state: DataFrame) -> DataFrame:
    """Finished bars of stored state that may hold several partial rows per key."""
    return finish(merge_state(state))


def bars_from_trades(trades: DataFrame, lv: Level) -> DataFrame:
    """Finished bars of one level straight from eligible trades (one aggregation, one shuffle)."""
    return finish(state_from_trades(trades, lv))


def ts_as_instant(lv: Level, ts="ts") -> Column:
    """Bucket start as an instant; calendar buckets start at New York midnight."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts if lv.intraday else clock.market_midnight(ts)


def partition_value(lv: Level, ts="ts") -> Column | None:
    """Storage partition value of a state row at its level, or None when unpartitioned."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    if lv.partition == "day":
        return clock.market_date_of_ts(ts)
    if lv.partition == "month":
        return F.trunc(clock.market_date_of_ts(ts), "month")
    if lv.partition == "year":
        return F.year(ts)
    return None


__all__ = [
    "BAR_COLUMNS",
    "LEVELS",
    "LEVEL_NAMES",
    "Level",
    "bars_from_trades",
    "finish",
    "level",
    "merge_state",
    "order_key",
    "position_number",
    "read_bars",
    "rollup",
    "state_from_trades",
]

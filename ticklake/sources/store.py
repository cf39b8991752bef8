"""Stored tables: trades, ticker snapshots, bar state per level, quarantine, and the log of loads.

Layout under one store root.  Every row names the load that wrote it, which is
one delivered file or one day of a stream's micro-batch; loads written together
share a ``run``, by which files are partitioned so that others stay unread.
Every write has a ``part`` folder of its own, so that any number of jobs can
write to a table at the same time.

``trades/part=P/run=R/trade_date=D``
    Trades by New York trade date, sorted by ticker, time and sequence number.
``tickers/part=P/run=R/year=Y/ts=D``
    Snapshots by year and snapshot day.
``state/<level>/part=P/run=R/<time partition>``
    Mergeable bar state per level: 1s and 1m by New York day, 30m by month, 1d
    by year, 1mo and 1y by run only.  Each load keeps its own partial rows;
    readers merge across loads.
``sketches/<level>/part=P/run=R/<time partition>``
    Price sketches beside the bar state, for loads that ask for them.
``contents/part=P/run=R``
    A digest of every raw row of loads that may be compared with later deliveries.
``quarantine/part=P/run=R``
    Raw trade rows that a load rejected, with the reason.
``log/part=P``
    One row per finished load or compaction.

Loads only ever add files, and readers take the rows of live loads alone, by a
join with the log.  A load is live once it is in the log, which happens after
all its rows are written, and as long as no later load of the same batch
follows.  So a reloaded file replaces all its earlier rows in every table at
once, whatever dates they fall on, and an interrupted load leaves nothing that
can be seen.  A day that arrived by stream stays live until the day's own file
is loaded.

A compaction merges the rows of those live loads that none has merged yet, and
logs them.  Readers then take its rows instead, until one of its loads is
replaced; they go back to the loads' own rows until the next compaction.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from ticklake.functions import clock
from ticklake.operators import bars
from ticklake.operators.periods import by_period
from ticklake.plans.catalog import ensure_checkpoint_dir
from ticklake.schemas import BAR_STATE_COLUMNS, RAW_TICKER_SCHEMA, RAW_TRADE_SCHEMA, TRADE_SCHEMA

TRADES, TICKERS = "trades", "tickers"
FILE, STREAM, COMPACTION = "file", "stream", "compaction"

_LOAD, _RUN = StructField("load", StringType()), StructField("run", StringType())
_STATE_TYPES = {
    "ticker": "string",
    "open": "double",
    "open_key": bars.POSITION_TYPE,
    "high": "double",
    "low": "double",
    "close": "double",
    "close_key": bars.POSITION_TYPE,
    "volume": "bigint",
    "liquidity": bars.LIQUIDITY_TYPE,
    "count": "bigint",
}
#: Instants that are read from their nanoseconds instead of being stored beside them.
_DERIVED = {"ts": "ts_ns", "ts_participant": "ts_participant_ns", "ts_trf": "ts_trf_ns"}
_STORED_TRADE = StructType([f for f in TRADE_SCHEMA.fields if f.name not in _DERIVED])
_PARTITION_TYPES = {"day": "date", "month": "date", "year": "int"}


#: One row per load of a batch, and one per load that a compaction of a folder merged (``folded``).
LOG_SCHEMA = "relation string, batch string, day date, origin string, load string, folded string, committed_at timestamp"


def new_run() -> str:
    """A name for loads written together, never used before."""
    return uuid.uuid4().hex[:12]


def load_id(batch: Column, run: str) -> Column:
    """The name of a batch's load within a run."""
    return F.concat(batch, F.lit(f"~{run}"))


def _run(load: Column) -> Column:
    return F.substring_index(load, "~", -1)


def _of(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Stored rows of the given loads (``run`` and ``load``)."""
    return rows.join(F.broadcast(loads), ["run", "load"], "left_semi")


class Store:
    """A root folder holding the stored tables of one deployment."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------ files

    def _new_part(self, folder: str) -> str:
        """A folder for one write alone: Spark jobs that write to the same one at a time delete each other's work."""
        return f"{self.root}/{folder}/part={uuid.uuid4().hex}"

    def _append(self, folder: str, rows: DataFrame, partitions: list[str], order: list[str], dealt: bool = False) -> None:
        """Adds rows in files of Spark's advisory size, sorted within; a large partition is split over tasks.

        Rows that are ``dealt`` lie together by partition already and are written from where they are.
        """
        placed = rows if dealt else rows.hint("rebalance", *partitions)
        partitions = ["run", *partitions]
        ordered = placed.withColumn("run", _run(F.col("load"))).sortWithinPartitions(*partitions, *order)
        ordered.write.partitionBy(*partitions).option("compression", "zstd").parquet(self._new_part(folder))

    def _scan(self, folder: str, schema: StructType | str) -> DataFrame:
        """All rows of a folder, those of dead and unfinished loads included; none before its first load."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{folder}")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _rows(self, folder: str, schema: StructType, relation: str, run: str | None = None) -> DataFrame:
        """Rows of the live loads, or those of one run, finished or not; other runs stay unread.

        The names of the live loads go to all tasks, so that no row has to move to meet its load's.
        """
        rows = self._scan(folder, StructType([*schema.fields, _RUN]))
        chosen = _of(rows, self._readable(folder, relation)) if run is None else rows.where(F.col("run") == run)
        return chosen.select(*[f.name for f in schema.fields])

    # ------------------------------------------------------------ log

    def commit(self, loads: DataFrame) -> None:
        """Makes finished loads visible, all at once: columns ``relation, batch, day, origin, load`` and, for a compaction, ``folded``."""
        folded = F.col("folded") if "folded" in loads.columns else F.lit(None).cast("string")
        rows = loads.select("relation", "batch", "day", "origin", "load", folded.alias("folded"), F.current_timestamp().alias("committed_at"))
        rows.coalesce(1).write.parquet(self._new_part("log"))

    def _latest(self, relation: str, compactions: bool = False) -> DataFrame:
        """Log rows of the last load of each batch, or of the last compaction of its name."""
        wanted = (F.col("relation") == relation) & ((F.col("origin") == COMPACTION) == compactions)
        place = F.struct("committed_at", "load")
        last = F.max(place).over(Window.partitionBy("batch"))
        return self._scan("log", LOG_SCHEMA).where(wanted).withColumn("last", last).where(place == F.col("last"))

    def _live(self, relation: str) -> DataFrame:
        """Loads whose rows count; streamed ones only while their day's own file isn't loaded."""
        delivered = F.max(F.col("origin") == FILE).over(Window.partitionBy("day"))
        return self._latest(relation).withColumn("delivered", delivered).where((F.col("origin") == FILE) | F.col("day").isNull() | ~F.col("delivered"))

    def _merged(self, folder: str, live: DataFrame) -> DataFrame:
        """Live loads that a compaction of live loads alone holds, with its name."""
        folds = self._latest(folder, compactions=True).select(F.col("load").alias("holder"), F.col("folded").alias("load"))
        whole = F.min(F.col("alive").isNotNull()).over(Window.partitionBy("holder"))
        checked = folds.join(live.select("load", F.lit(True).alias("alive")), "load", "left").withColumn("whole", whole)
        return checked.where("whole").select("load", "holder")

    def _readable(self, folder: str, relation: str) -> DataFrame:
        """What to read of a folder: ``run`` and ``load`` of compactions, and of live loads beside them."""
        live = self._live(relation)
        held = live.select("load").join(self._merged(folder, live), "load", "left").select(F.coalesce("holder", "load").alias("load"))
        return held.select(_run(F.col("load")).alias("run"), "load").distinct()

    def loaded_days(self, relation: str) -> DataFrame:
        """Days whose own delivered file is loaded; streamed rows alone don't make a day loaded."""
        return self._live(relation).where((F.col("origin") == FILE) & F.col("day").isNotNull()).select("day").distinct()

    # ------------------------------------------------------------ trades

    def write_trades(self, trades: DataFrame, dealt: bool = False) -> None:
        """Stores trades that carry a ``load`` column; ``dealt`` if few tasks hold each trade date's."""
        self._append(TRADES, trades.select(*_STORED_TRADE.names, "load"), ["trade_date"], ["ticker", "ts_ns", "seqnum"], dealt)

    def read_trades(self, run: str | None = None) -> DataFrame:
        """Live trades, or those of one run, finished or not."""
        stored = self._rows(TRADES, StructType([*_STORED_TRADE.fields, _LOAD]), TRADES, run)
        return stored.withColumns({ts: clock.ns_to_timestamp(ns) for ts, ns in _DERIVED.items()}).select(*TRADE_SCHEMA.names, "load")

    def write_quarantine(self, rejected: DataFrame) -> None:
        """Stores raw trade rows with their ``file_name``, ``reason`` and ``load``."""
        self._append("quarantine", rejected.select(*[f.name for f in RAW_TRADE_SCHEMA.fields], "file_name", "reason", "load"), [], ["file_name"])

    def read_quarantine(self, run: str | None = None) -> DataFrame:
        """Rejected raw trade rows of live loads, or of one run, with their ``file_name``, ``reason`` and ``load``."""
        named = [StructField("file_name", StringType()), StructField("reason", StringType())]
        return self._rows("quarantine", StructType([*RAW_TRADE_SCHEMA.fields, *named, _LOAD]), TRADES, run)

    def write_contents(self, digests: DataFrame) -> None:
        """Stores which raw rows a file held: ``file_name``, ``digest``, ``rows`` and ``load``, from where they were counted."""
        self._append("contents", digests.select("file_name", "digest", "rows", "load"), [], ["file_name"], dealt=True)

    def read_contents(self) -> DataFrame:
        """Digests of the raw rows of live loads, as far as they were stored."""
        return self._rows("contents", StructType.fromDDL("file_name string, digest binary, rows bigint, load string"), TRADES)

    def loaded_files(self) -> DataFrame:
        """Names of the delivered trade files that are loaded."""
        return self._live(TRADES).where(F.col("origin") == FILE).select(F.col("batch").alias("file_name"))

    # ------------------------------------------------------------ tickers

    def write_tickers(self, snapshots: DataFrame) -> None:
        """Stores snapshots that carry their ``ts`` date and a ``load`` column."""
        rows = snapshots.select("ts", *[f.name for f in RAW_TICKER_SCHEMA.fields], F.year("ts").alias("year"), "load")
        self._append(TICKERS, rows, ["year", "ts"], ["ticker"])

    def read_tickers(self) -> DataFrame:
        schema = StructType([StructField("ts", DateType()), *RAW_TICKER_SCHEMA.fields]).add("year", IntegerType()).add(_LOAD)
        return self._rows(TICKERS, schema, TICKERS).select("ts", *[f.name for f in RAW_TICKER_SCHEMA.fields])

    # ------------------------------------------------------------ bar state

    def write_state(self, level: str, state: DataFrame, dealt: bool = False) -> None:
        """Stores partial bar state that carries a ``load`` column; ``dealt`` if each task holds whole days or months of it."""
        self._write_level("state", level, state.select(*BAR_STATE_COLUMNS, "load"), dealt)

    def _write_level(self, folder: str, level: str, rows: DataFrame, dealt: bool = False) -> None:
        lv = bars.level(level)
        part = bars.partition_value(lv, "ts")
        dated = rows if part is None else rows.withColumn(lv.partition, part)
        self._append(f"{folder}/{level}", dated, [] if part is None else [lv.partition], ["ticker", "ts"], dealt)

    def read_state(self, level: str, run: str | None = None) -> DataFrame:
        """Live partial state of a level, or that of one run, finished or not."""
        return self._rows(f"state/{level}", self._state_schema(level), TRADES, run)

    def _all_state(self, level: str) -> DataFrame:
        return self._scan(f"state/{level}", StructType([*self._state_schema(level).fields, _RUN]))

    @staticmethod
    def _state_schema(level: str) -> StructType:
        lv = bars.level(level)
        types = {**_STATE_TYPES, "ts": "timestamp" if lv.intraday else "date"}
        columns = [f"{c} {types[c]}" for c in BAR_STATE_COLUMNS] + ([f"{lv.partition} {_PARTITION_TYPES[lv.partition]}"] if lv.partition else [])
        return StructType.fromDDL(", ".join(columns)).add(_LOAD)

    def read_bars(self, level: str) -> DataFrame:
        """Finished bars of a level: partial rows of all live loads merged."""
        daily = "day" if bars.level(level).partition == "day" else None
        return by_period(self.read_state(level), daily, lambda rows: bars.read_bars(rows.select(*BAR_STATE_COLUMNS)))

    def write_sketches(self, level: str, sketches: DataFrame) -> None:
        """Stores price sketches that carry a ``load`` column."""
        self._write_level("sketches", level, sketches.select("ticker", "ts", "count", "sketch", "load"))

    def read_sketches(self, level: str, run: str | None = None) -> DataFrame:
        """Live price sketches of a level, several per bar possible, or those of one run."""
        ts = "timestamp" if bars.level(level).intraday else "date"
        schema = StructType.fromDDL(f"ticker string, ts {ts}, count bigint, sketch binary, load string")
        return self._rows(f"sketches/{level}", schema, TRADES, run)

    # ------------------------------------------------------------ compaction

    def compact_state(self, level: str) -> None:
        """Merges a level's state of all loads since the last compaction into one row per key."""

        def write(fresh: DataFrame, load: str) -> None:
            merged = by_period(_of(self._all_state(level), fresh), bars.level(level).partition, lambda rows: bars.merge_state(rows.select(*BAR_STATE_COLUMNS)))
            self.write_state(level, merged.withColumn("load", F.lit(load)), dealt=True)

        self._compact(f"state/{level}", write)

    def compact_trades(self) -> None:
        """Writes the trades of all loads since the last compaction again in larger files, every row as it is."""

        def write(fresh: DataFrame, load: str) -> None:
            rows = _of(self._scan(TRADES, StructType([*_STORED_TRADE.fields, _LOAD, _RUN])), fresh)
            self.write_trades(by_period(rows, "trade_date", lambda some: some.withColumn("load", F.lit(load))), dealt=True)

        self._compact(TRADES, write)

    def compact(self) -> None:
        """Compacts the trades and the bar state of all levels; does nothing where nothing was loaded since."""
        self.compact_trades()
        for level in bars.LEVEL_NAMES:
            self.compact_state(level)

    def _compact(self, folder: str, write: Callable[[DataFrame, str], None]) -> None:
        """Merges the live loads that no compaction holds.

        Their names are fixed first, so that loads that finish meanwhile are
        neither read nor logged as merged.  Of two compactions that run at the
        same time, which have the same number, the later one counts.
        """
        ensure_checkpoint_dir(self.spark)
        live = self._live(TRADES)
        fresh = live.select("load").join(self._merged(folder, live), "load", "left_anti").select(_run(F.col("load")).alias("run"), "load").checkpoint()
        if fresh.isEmpty():
            return
        number = self._latest(folder, compactions=True).select("batch").distinct().count()
        batch = f"{folder}#{number}"
        load = f"{batch}~{new_run()}"
        write(fresh, load)
        named = {"relation": folder, "batch": batch, "origin": COMPACTION, "load": load}
        self.commit(fresh.select(F.col("load").alias("folded")).withColumns({"day": F.lit(None).cast("date"), **{k: F.lit(v) for k, v in named.items()}}))

    # ------------------------------------------------------------ SQL

    def register_views(self) -> dict[str, str]:
        """Registers temporary SQL views: ``trades``, ``tickers`` and each level's finished bars; returns level to view name."""
        self.read_trades().drop("load").createOrReplaceTempView(TRADES)
        self.read_tickers().createOrReplaceTempView(TICKERS)
        for level, view in bars.VIEW_NAMES.items():
            self.read_bars(level).createOrReplaceTempView(view)
        return dict(bars.VIEW_NAMES)

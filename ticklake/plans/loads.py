"""Load jobs: delivered trade and ticker rows into the stored tables, with bars kept current.

A load takes raw rows that carry the delivered ``file_name`` (from a CSV scan
of the landing folder, or from any table of raw rows).  Each delivered file is
one batch.  Files whose day is already loaded are skipped, so a rerun adds
nothing; ``replace`` loads given files again in place of their earlier rows.

One job, for a bounded number of files at a time:

1. splits valid from invalid rows, which go to quarantine with their reason;
2. normalises valid rows, drops test symbols by SIP instant and stores the rest;
3. adds partial bar state of each level for these files only: the finest from
   the trades just stored, each further one from the level below;
4. logs the files as loaded, which makes all of this visible at once.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions import clock
from ticklake.functions import trade_fields as tf
from ticklake.functions.symbols import SymbolRules
from ticklake.operators import bars, price_sketches, tickers, trades
from ticklake.operators.periods import by_period, coarser, row_counts, row_places
from ticklake.plans.catalog import ensure_checkpoint_dir
from ticklake.schemas import RAW_TRADE_COLUMNS
from ticklake.sources.store import FILE, TICKERS, TRADES, Store, load_id, new_run

#: Delivered files that one pass handles, about a year of them; a longer backfill is a sequence of passes.
#: No raw row is kept between the steps of a pass.
FILES_PER_PASS = 250


@dataclass
class LoadReport:
    """Files that a load took in, and how many rows of each it rejected by reason."""

    files: list[str] = field(default_factory=list)
    rejected: dict[tuple[str, str], int] = field(default_factory=dict)


def _files(store: Store, names: DataFrame, relation: str, replace: bool) -> list[str]:
    """The delivered files in column ``file_name`` to load, in name order; names that don't start with a date are none."""
    days = names.select("file_name").distinct().withColumn("day", clock.file_day("file_name")).where(F.col("day").isNotNull())
    pending = days if replace else days.join(store.loaded_days(relation), "day", "left_anti")
    return [r.file_name for r in pending.orderBy("file_name").collect()]


def _passes(files: list[str], at_once: int | None) -> list[list[str]]:
    step = at_once or max(1, len(files))
    return [files[i : i + step] for i in range(0, len(files), step)]


def _log_files(store: Store, relation: str, files: list[str], run: str) -> None:
    """Logs files as loaded; one without rows counts too, so that it isn't opened again."""
    name = F.col("file_name")
    columns = {"relation": F.lit(relation), "batch": name, "day": clock.file_day(name), "origin": F.lit(FILE), "load": load_id(name, run)}
    store.commit(_names(store, files).withColumns(columns))


def load_trades(
    store: Store,
    raw: DataFrame,
    rules: SymbolRules,
    levels: list[str] | None = None,
    files: list[str] | None = None,
    replace: bool = False,
    files_per_pass: int | None = FILES_PER_PASS,
    contents: bool = False,
    quantiles: bool = False,
) -> LoadReport:
    """Loads raw trade rows into trades, quarantine and bar state.

    ``files`` names the delivered files of ``raw``, if known, which saves a
    look at its rows.  Files of loaded days are skipped unless ``replace`` is
    set; then each takes the place of what was loaded under its name.
    ``contents`` also stores what ``sync_trades`` compares later deliveries
    with, ``quantiles`` price sketches for every bar.
    """
    names = raw.select("file_name") if files is None else _names(store, files)
    chosen = _files(store, names, TRADES, replace)
    report = LoadReport(chosen)
    for some in _passes(chosen, files_per_pass):
        rows = raw.where(F.col("file_name").isin(some)).withColumn("batch", F.col("file_name"))
        run = store_rows(store, rows, rules, levels)
        if contents:
            store.write_contents(row_digests(rows).withColumn("load", load_id(F.col("file_name"), run)))
        if quantiles:
            refresh_sketches(store, run)
        rejected = store.read_quarantine(run).groupBy("file_name", "reason").count()
        report.rejected |= {(r.file_name, r.reason): r["count"] for r in rejected.collect()}
        _log_files(store, TRADES, some, run)
    return report


def _names(store: Store, files: list[str]) -> DataFrame:
    return store.spark.createDataFrame([(f,) for f in files], "file_name string")


def store_rows(store: Store, raw: DataFrame, rules: SymbolRules, levels: list[str] | None = None) -> str:
    """Stores raw trade rows that carry a ``batch`` column, as one new load per batch that isn't logged yet; returns their run.

    The raw rows are read once for the quarantine and once for the trades, so
    that none has to be kept on the executors however many there are.  Delivered
    files hold a day each, so rows mostly lie together by trade date already;
    only where they don't are they moved before they are stored.
    """
    run = new_run()
    days, together = row_places(raw, clock.market_date_of_ns("sip_timestamp"))
    rows = raw.withColumns({"load": load_id(F.col("batch"), run), "reason": tf.invalid_reason()})
    store.write_quarantine(rows.where(F.col("reason").isNotNull()))
    valid = rows.where(F.col("reason").isNull())
    store.write_trades(trades.drop_test_symbols(trades.normalize(valid, ("load",)), rules), dealt=together)
    refresh_bars(store, run, levels, days)
    return run


def refresh_bars(store: Store, run: str, levels: list[str] | None = None, days: Counter | None = None) -> None:
    """Adds partial bar state of the loads of a run, from their stored trades alone.

    The first level is aggregated from the trades; each further level from the
    stored state of the level below, a few days or months in a task.  Partition
    filters keep all other loads unread.  ``days`` has at least the number of
    trades of each trade date, if known.
    """
    child, stored = None, store.read_trades(run)
    for name in bars.LEVEL_NAMES if levels is None else levels:
        level = bars.level(name)
        if child is None:
            days = row_counts(stored, "trade_date") if days is None else days
            state = by_period(stored, "trade_date", lambda rows: bars.state_from_trades(trades.eligible(rows), level, ("load",)), days)
        else:
            known = coarser(days, child.partition) if child.partition else None
            state = by_period(store.read_state(child.name, run), child.partition, lambda rows: bars.rollup(rows, child, level, ("load",)), known)
        store.write_state(name, state, dealt=True)
        child = level


def refresh_sketches(store: Store, run: str) -> None:
    """Adds price sketches of the loads of a run at all levels, the finest from their trades, each further one from the level below."""
    child = None
    for level in bars.LEVELS:
        if child is None:
            found = price_sketches.sketches_from_trades(trades.eligible(store.read_trades(run)), level, ("load",))
        else:
            found = price_sketches.rollup_sketches(store.read_sketches(child.name, run), child, level, ("load",))
        store.write_sketches(level.name, found)
        child = level


def row_digests(raw: DataFrame) -> DataFrame:
    """How often each raw row occurs in its file, by a digest of its thirteen columns; empty text counts as null."""
    text = [F.col(c).cast("string") for c in RAW_TRADE_COLUMNS]
    marked = [F.when(t.isNull() | (t == ""), F.lit("\x00")).otherwise(t) for t in text]
    digest = F.unhex(F.md5(F.concat_ws("\x01", *marked)))
    return raw.groupBy("file_name", digest.alias("digest")).agg(F.count(F.lit(1)).alias("rows"))


def sync_trades(store: Store, raw: DataFrame, rules: SymbolRules, levels: list[str] | None = None) -> DataFrame:
    """Loads those delivered files of ``raw`` that are new or hold other rows than when they were loaded.

    Returns a row per file: ``file_name``, ``action`` (``loaded``,
    ``replaced`` or ``unchanged``), ``rows_removed`` and ``rows_added``.
    Repeated rows count each time; their order doesn't.  Files loaded without
    ``contents`` can't be compared, so they are replaced once.
    """
    ensure_checkpoint_dir(store.spark)
    now, before = row_digests(raw), store.read_contents().select("file_name", "digest", F.col("rows").alias("held"))
    known = store.loaded_files().withColumn("known", F.lit(True))
    both = now.join(before.join(now.select("file_name").distinct(), "file_name", "left_semi"), ["file_name", "digest"], "full")
    change = F.coalesce("rows", F.lit(0)) - F.coalesce("held", F.lit(0))
    totals = both.groupBy("file_name").agg(F.sum(F.greatest(-change, F.lit(0))).alias("rows_removed"), F.sum(F.greatest(change, F.lit(0))).alias("rows_added"))
    action = F.when(F.col("known").isNull(), "loaded").when(F.col("rows_removed") + F.col("rows_added") > 0, "replaced").otherwise("unchanged")
    report = totals.join(known, "file_name", "left").select("file_name", action.alias("action"), "rows_removed", "rows_added").checkpoint()
    changed = [r.file_name for r in report.where(F.col("action") != "unchanged").select("file_name").collect()]
    if changed:
        load_trades(store, raw, rules, levels, files=changed, replace=True, contents=True)
    return report


def load_tickers(
    store: Store, raw: DataFrame, rules: SymbolRules, files: list[str] | None = None, replace: bool = False, files_per_pass: int | None = FILES_PER_PASS
) -> LoadReport:
    """Loads snapshot files: dated by file name, test symbols dropped, stored by year and day.  Arguments as in ``load_trades``."""
    names = raw.select("file_name") if files is None else _names(store, files)
    chosen = _files(store, names, TICKERS, replace)
    for some in _passes(chosen, files_per_pass):
        run = new_run()
        rows = tickers.with_snapshot_day(raw.where(F.col("file_name").isin(some)), "ts")
        store.write_tickers(rows.where(~rules.on_day("ticker", "ts")).withColumn("load", load_id(F.col("file_name"), run)))
        _log_files(store, TICKERS, some, run)
    return LoadReport(chosen)

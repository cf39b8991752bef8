"""Loads of a landing folder: find delivered files, scan a bounded number at a time, store them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.symbols import SymbolRules
from ticklake.plans import loads
from ticklake.sources import delivered, landing
from ticklake.sources.store import TICKERS, TRADES, Store


def pending_paths(store: Store, folder: str, relation: str) -> dict[str, str]:
    """Path of each delivered file of ``relation`` whose day isn't loaded, by file name.

    A file that lies in several folders is taken once, from the first of them.
    """
    loaded = store.loaded_days(relation).select(F.lit(relation).alias("table_name"), F.col("day").alias("partition_day"))
    files = landing.pending_files(landing.list_landing_files(store.spark, folder), loaded, relation, relation)
    return {r.file_name: r.path for r in files.groupBy("file_name").agg(F.min("path").alias("path")).orderBy("file_name").collect()}


def sync_trade_files(store: Store, folder: str, rules: SymbolRules, since: str = "") -> DataFrame | None:
    """Loads new and changed daily trade files below ``folder``; returns ``loads.sync_trades``'s report, None without any file.

    Reads all files whose names are not below ``since``, a date or its beginning.
    """
    files = landing.delivered_files(landing.list_landing_files(store.spark, folder), TRADES).where(F.col("file_name") >= since)
    paths = [r.path for r in files.groupBy("file_name").agg(F.min("path").alias("path")).orderBy("file_name").collect()]
    return loads.sync_trades(store, delivered.scan_trade_files(store.spark, paths), rules) if paths else None


def _load_folder(store: Store, folder: str, relation: str, rules: SymbolRules, files_per_pass: int, scan: Callable, load: Callable, **options) -> loads.LoadReport:
    paths, report = pending_paths(store, folder, relation), loads.LoadReport()
    names = list(paths)
    for at in range(0, len(names), files_per_pass):
        some = names[at : at + files_per_pass]
        raw: DataFrame = scan(store.spark, [paths[name] for name in some])
        done = load(store, raw, rules, files=some, **options)
        report.files += done.files
        report.rejected |= done.rejected
    return report


def load_trade_files(store: Store, folder: str, rules: SymbolRules, files_per_pass: int = loads.FILES_PER_PASS) -> loads.LoadReport:
    """Loads the pending daily trade files below ``folder``, and stores what ``sync_trade_files`` compares them with."""
    return _load_folder(store, folder, TRADES, rules, files_per_pass, delivered.scan_trade_files, loads.load_trades, contents=True)


def load_ticker_files(store: Store, folder: str, rules: SymbolRules, files_per_pass: int = loads.FILES_PER_PASS) -> loads.LoadReport:
    """Loads the pending ticker snapshot files below ``folder``."""
    return _load_folder(store, folder, TICKERS, rules, files_per_pass, delivered.scan_ticker_files, loads.load_tickers)

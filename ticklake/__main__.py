"""Command line: ``python -m ticklake <command> ...`` (or the same file through ``spark-submit``).

Commands
  load-trades   Load pending daily trade files of a landing folder into a store.
  load-tickers  Load pending ticker snapshot files of a landing folder into a store.
  sync-trades   Load new trade files of a landing folder, and those again whose rows changed.
  compact       Write stored trades and bar state again in fewer files, one bar state row per key.
  stream        Run a trade stream, of raw-row Parquet files or feed messages, into a store.
  sql           Run a statement over the views trades, tickers and agg1s to agg1y of a store.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ticklake.functions.symbols import SymbolRules
from ticklake.plans import landing_loads, loads
from ticklake.sources.store import Store
from ticklake.streaming import feed, trade_stream


def _rules(spark: SparkSession, path: str | None, anchored: bool) -> SymbolRules:
    if path is None:
        return SymbolRules.default(anchored)
    if path.endswith(".csv"):
        table = spark.read.option("header", "true").csv(path)
        table = table.selectExpr(
            "regex",
            "CAST(nullif(`from`, '') AS DATE) AS after_day",
            "CAST(nullif(`to`, '') AS DATE) AS before_day",
        )
    else:
        table = spark.read.parquet(path)
    return SymbolRules.from_table(table, anchored)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ticklake")
    sub = parser.add_subparsers(dest="command", required=True)
    commands = {name: sub.add_parser(name) for name in ("load-trades", "load-tickers", "sync-trades", "compact", "stream", "sql")}
    for p in commands.values():
        p.add_argument("--store", required=True, help="store root folder")
    for name in ("load-trades", "load-tickers", "sync-trades", "stream"):
        commands[name].add_argument("--rules", help="test-symbol rules: CSV (regex,from,to) or Parquet; built-in ones if left out")
        commands[name].add_argument("--anchored", action="store_true", help="rules must match the whole ticker")
    for name in ("load-trades", "load-tickers", "sync-trades"):
        commands[name].add_argument("--landing", required=True, help="landing folder holding trades/ and tickers/")
    commands["sync-trades"].add_argument("--since", default="", help="first file name to compare, such as 2024-03")
    for name in ("load-trades", "load-tickers"):
        commands[name].add_argument("--files-per-pass", type=int, default=loads.FILES_PER_PASS, help="delivered files handled at a time")
    stream = commands["stream"]
    stream.add_argument("--source", required=True, help="folder receiving the files")
    stream.add_argument("--format", choices=("rows", "feed"), default="rows", help="raw-row Parquet files or JSON feed messages")
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--every", default="5 minutes", help="time between micro-batches")
    stream.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    commands["sql"].add_argument("statement")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ticklake {args.command}").getOrCreate()
    store = Store(spark, args.store)
    if args.command in ("load-trades", "load-tickers"):
        load = landing_loads.load_trade_files if args.command == "load-trades" else landing_loads.load_ticker_files
        report = load(store, args.landing, _rules(spark, args.rules, args.anchored), args.files_per_pass)
        print(f"loaded {len(report.files)} files")
        for (name, reason), rows in sorted(report.rejected.items()):
            print(f"rejected {rows} rows of {name}: {reason}")
    elif args.command == "sync-trades":
        report = landing_loads.sync_trade_files(store, args.landing, _rules(spark, args.rules, args.anchored), args.since)
        for r in report.where("action <> 'unchanged'").orderBy("file_name").toLocalIterator() if report else []:
            print(f"{r.action} {r.file_name}: {r.rows_removed} rows removed, {r.rows_added} added")
    elif args.command == "compact":
        store.compact()
    elif args.command == "stream":
        if args.format == "feed":
            rows = feed.messages_to_raw_rows(feed.feed_messages(spark, args.source))
        else:
            rows = trade_stream.trade_row_stream(spark, args.source)
        every = None if args.available_now else args.every
        rules = _rules(spark, args.rules, args.anchored)
        trade_stream.start_trade_stream(rows, store, rules, args.checkpoint, processing_time=every).awaitTermination()
    elif args.command == "sql":
        store.register_views()
        found = spark.sql(args.statement)
        print("\t".join(found.columns))
        for row in found.toLocalIterator():
            print("\t".join("" if value is None else str(value) for value in row))


if __name__ == "__main__":
    main()

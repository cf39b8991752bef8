"""ticklake: US equity trade prints and OHLCV bars on Apache Spark.

The package loads daily trade and ticker-detail files into partitioned
Parquet tables, normalises ids, venue codes and nanosecond timestamps, removes
exchange test symbols and turns eligible trades into open/high/low/close,
volume and VWAP bars at six resolutions.  Bars are kept as mergeable state so
that batch loads, late trades, replays and Structured Streaming all give the
same answer.  Every step is a DataFrame transformation built from Spark's
built-in expressions.
"""

__version__ = "0.1.0"

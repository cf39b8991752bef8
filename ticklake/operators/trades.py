"""Raw trade reports: validation, quarantine, normalisation, test symbols, eligibility."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions import clock
from ticklake.functions import trade_fields as tf
from ticklake.functions.symbols import SymbolRules
from ticklake.schemas import RAW_TRADE_COLUMNS, TRADE_COLUMNS


def with_invalid_reason(raw: DataFrame, name: str = "reason") -> DataFrame:
    """Adds the first failed validity check of each raw row (null when valid)."""
    return raw.withColumn(name, tf.invalid_reason())


def valid_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose venue and tape codes are known and whose condition list parses."""
    return raw.where(tf.is_valid())


def invalid_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that fail validation, with the first failed check as ``reason``."""
    return with_invalid_reason(raw).where(F.col("reason").isNotNull())


def normalize(valid_raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Converts valid raw rows to the stored trade schema.

    ``keep`` names extra input columns (such as ``file_name``) carried along.
    """
    ts = clock.ns_to_timestamp("sip_timestamp")
    part_ns = clock.ns_to_optional_timestamp_ns("participant_timestamp")
    trf_ns = clock.ns_to_optional_timestamp_ns("trf_timestamp")
    cols = {
        "seqnum": F.col("sequence_number").cast("long"),
        "tape": F.col("tape").cast("smallint"),
        "id": tf.trade_id("id"),
        "ticker": F.col("ticker"),
        "ts": ts,
        "ts_ns": F.col("sip_timestamp").cast("long"),
        "ts_participant": clock.ns_to_timestamp(part_ns),
        "ts_participant_ns": part_ns,
        "ts_trf": clock.ns_to_timestamp(trf_ns),
        "ts_trf_ns": trf_ns,
        "price": F.col("price").cast("double"),
        "size": F.col("size").cast("long"),
        "conditions": tf.parse_conditions("conditions"),
        "correction": F.coalesce(F.col("correction"), F.lit(0)).cast("smallint"),
        "exchange": F.col("exchange").cast("smallint"),
        "trf": F.coalesce(F.col("trf_id"), F.lit(0)).cast("smallint"),
        "trade_date": clock.market_date_of_ts(ts),
    }
    return valid_raw.select(*[cols[c].alias(c) for c in TRADE_COLUMNS], *keep)


def drop_test_symbols(trades: DataFrame, rules: SymbolRules, ticker: str = "ticker", ts_ns: str = "ts_ns") -> DataFrame:
    """Removes rows whose ticker is a test symbol at the row's SIP instant."""
    return trades.where(~rules.at_instant(ticker, ts_ns))


def eligible(trades: DataFrame) -> DataFrame:
    """Stored-schema trades that count for bars."""
    return trades.where(tf.is_eligible("correction", "price", "conditions"))


def stored_trades(raw: DataFrame, rules: SymbolRules, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid, non-test raw rows in the stored trade schema."""
    return drop_test_symbols(normalize(valid_rows(raw), keep), rules)


def raw_eligible(raw: DataFrame) -> DataFrame:
    """Valid raw rows that count for bars, judged on the raw columns before any conversion."""
    return valid_rows(raw).where(
        (F.coalesce(F.col("correction"), F.lit(0)) == 0)
        & (F.col("price") != 0)
        & ~tf.raw_has_excluded_condition("conditions")
    )


def eligible_trades(raw: DataFrame, rules: SymbolRules, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trades that feed bars, in the stored schema.

    Eligibility is decided on the raw rows, so bars never parse condition
    lists; the result equals ``eligible(stored_trades(raw, rules))``.
    """
    return drop_test_symbols(normalize(raw_eligible(raw), keep), rules)


def raw_columns(df: DataFrame) -> DataFrame:
    """The thirteen raw trade columns, in delivered order."""
    return df.select(*RAW_TRADE_COLUMNS)

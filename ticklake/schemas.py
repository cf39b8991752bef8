"""Declared schemas of raw files and stored tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw trade file columns in their delivered header order, with declared types.
RAW_TRADE_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("conditions", StringType()),
        StructField("correction", ShortType()),
        StructField("exchange", ShortType()),
        StructField("id", StringType()),
        StructField("participant_timestamp", LongType()),
        StructField("price", DoubleType()),
        StructField("sequence_number", LongType()),
        StructField("sip_timestamp", LongType()),
        StructField("size", DoubleType()),
        StructField("tape", ShortType()),
        StructField("trf_id", ShortType()),
        StructField("trf_timestamp", LongType()),
    ]
)
RAW_TRADE_COLUMNS = [f.name for f in RAW_TRADE_SCHEMA.fields]

# Raw ticker-detail file columns in their delivered header order.
RAW_TICKER_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("active", BooleanType()),
        StructField("name", StringType()),
        StructField("primary_exchange", StringType()),
        StructField("list_date", DateType()),
        StructField("delisted_utc", StringType()),
        StructField("description", StringType()),
        StructField("homepage_url", StringType()),
        StructField("address1", StringType()),
        StructField("address2", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("country", StringType()),
        StructField("postal_code", StringType()),
        StructField("icon_url", StringType()),
        StructField("logo_url", StringType()),
        StructField("accent_color", StringType()),
        StructField("light_color", StringType()),
        StructField("dark_color", StringType()),
        StructField("cik", StringType()),
        StructField("composite_figi", StringType()),
        StructField("phone_number", StringType()),
        StructField("share_class_figi", StringType()),
        StructField("share_class_shares_outstanding", DoubleType()),
        StructField("sic_code", IntegerType()),
        StructField("sic_description", StringType()),
        StructField("total_employees", LongType()),
        StructField("weighted_shares_outstanding", DoubleType()),
    ]
)
RAW_TICKER_COLUMNS = [f.name for f in RAW_TICKER_SCHEMA.fields]
# Ticker-detail columns that may be absent; the rest are text, empty rather than null.
NULLABLE_TICKER_COLUMNS = {
    "list_date",
    "share_class_shares_outstanding",
    "sic_code",
    "total_employees",
    "weighted_shares_outstanding",
}

# Stored trades table.
TRADE_SCHEMA = StructType(
    [
        StructField("seqnum", LongType()),
        StructField("tape", ShortType()),
        StructField("id", DecimalType(20, 0)),
        StructField("ticker", StringType()),
        StructField("ts", TimestampType()),
        StructField("ts_ns", LongType()),
        StructField("ts_participant", TimestampType()),
        StructField("ts_participant_ns", LongType()),
        StructField("ts_trf", TimestampType()),
        StructField("ts_trf_ns", LongType()),
        StructField("price", DoubleType()),
        StructField("size", LongType()),
        StructField("conditions", ArrayType(ShortType())),
        StructField("correction", ShortType()),
        StructField("exchange", ShortType()),
        StructField("trf", ShortType()),
        StructField("trade_date", DateType()),
    ]
)
TRADE_COLUMNS = [f.name for f in TRADE_SCHEMA.fields]

# Finished bar columns, in output order.
BAR_COLUMNS = ["ticker", "ts", "open", "high", "low", "close", "volume", "liquidity", "vwap", "count"]

# Mergeable bar state columns.
BAR_STATE_COLUMNS = [
    "ticker",
    "ts",
    "open",
    "open_key",
    "high",
    "low",
    "close",
    "close_key",
    "volume",
    "liquidity",
    "count",
]

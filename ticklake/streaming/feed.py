"""Live trade messages from a market-data feed, as raw trade rows.

A feed client (socket or websocket) appends each trade message as one JSON
line to files in a drop folder; this stream reads them and maps them to the
raw trade row, so they pass through the same validation, test-symbol removal,
trades table and bar levels as delivered files.  Message fields, with times in
epoch nanoseconds: ``sym`` ticker, ``c`` condition codes, ``e`` correction,
``x`` exchange, ``i`` trade id, ``y`` participant time, ``p`` price, ``q``
sequence number, ``t`` SIP time, ``s`` size, ``z`` tape, ``r`` reporting
facility, ``f`` facility time.  Condition codes are read as text, so that a row
with an unreadable code is rejected like one in a delivered file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, ShortType, StringType, StructField, StructType

from ticklake.streaming.trade_stream import delivery_name

FEED_SCHEMA = StructType(
    [
        StructField("ev", StringType()),
        StructField("sym", StringType()),
        StructField("c", ArrayType(StringType())),
        StructField("e", ShortType()),
        StructField("x", ShortType()),
        StructField("i", StringType()),
        StructField("y", LongType()),
        StructField("p", DoubleType()),
        StructField("q", LongType()),
        StructField("t", LongType()),
        StructField("s", DoubleType()),
        StructField("z", ShortType()),
        StructField("r", ShortType()),
        StructField("f", LongType()),
    ]
)

TRADE_EVENT = "T"


def feed_messages(spark: SparkSession, directory: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming feed messages from JSON-lines files in ``directory``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(directory)


def messages_to_raw_rows(messages: DataFrame) -> DataFrame:
    """Trade messages as raw trade rows; ``file_name`` names the feed file the message came in, after the day on which it arrived."""
    trades = messages.where(F.col("ev") == TRADE_EVENT).withColumn("feed_file", F.col("_metadata.file_name"))
    conditions = F.when(F.col("c").isNotNull(), F.concat(F.lit("["), F.array_join("c", ","), F.lit("]")))
    return trades.select(
        F.col("sym").alias("ticker"),
        conditions.alias("conditions"),
        F.col("e").alias("correction"),
        F.col("x").alias("exchange"),
        F.col("i").alias("id"),
        F.col("y").alias("participant_timestamp"),
        F.col("p").alias("price"),
        F.col("q").alias("sequence_number"),
        F.col("t").alias("sip_timestamp"),
        F.col("s").alias("size"),
        F.col("z").alias("tape"),
        F.col("r").alias("trf_id"),
        F.col("f").alias("trf_timestamp"),
        delivery_name("feed_file").alias("file_name"),
    )

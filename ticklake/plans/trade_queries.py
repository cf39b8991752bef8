"""Reports over the raw trade prints: validity, test symbols, exclusions, venues and timing.

Every report is one scan of the trade prints with its filters and derived
columns computed in the scan stage, then an aggregation with partial
(map-side) aggregation before the shuffle.  Code tables are folded into
literal maps; lookups on aggregated results are joins Spark plans itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.codes import EXCLUDED_CONDITIONS, OFFICIAL_CLOSE_CONDITION, OFFICIAL_OPEN_CONDITION
from ticklake.functions import clock
from ticklake.functions import code_lists
from ticklake.functions import trade_fields as tf
from ticklake.operators import bars, trades
from ticklake.plans import catalog
from ticklake.plans.sql_common import (
    CONDITIONS_INNER,
    ELIGIBLE_PREFIX,
    NONTEST_PREFIX,
    TEST_AT_INSTANT,
    VALID_PREFIX,
    VALID_TRADES_CTE,
)
from ticklake.schemas import RAW_TRADE_COLUMNS


def latency_ns():
    """SIP time minus participant time, in nanoseconds."""
    return F.col("ts_ns") - F.col("ts_participant_ns")


def _raw(spark, root):
    return catalog.trade_prints(spark, root)


def _rules(spark, root):
    return catalog.symbol_rules(spark, root)


def _stored(spark, root, keep=()):
    return trades.stored_trades(_raw(spark, root), _rules(spark, root), keep)


def _eligible(spark, root, keep=()):
    return trades.eligible(_stored(spark, root, keep))


# ---------------------------------------------------------------- row sets


def eligible_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades that count for bars, with sizes truncated toward zero."""
    return _eligible(spark, root, ("file_name",)).select(
        "ticker",
        F.col("seqnum").alias("sequence_number"),
        F.col("ts_ns").alias("sip_timestamp"),
        "price",
        "size",
        "file_name",
    )


ELIGIBLE_TRADES_SQL = ELIGIBLE_PREFIX + """
SELECT ticker, sequence_number, sip_timestamp, price, shares AS size, file_name FROM eligible"""


def normalize_trades(spark: SparkSession, root: str) -> DataFrame:
    """Valid raw rows in the stored trade schema, test symbols included."""
    return trades.normalize(trades.valid_rows(_raw(spark, root)))


NORMALIZE_TRADES_SQL = VALID_PREFIX + """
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
FROM valid"""


def drop_test_tickers(spark: SparkSession, root: str) -> DataFrame:
    """All raw rows except those whose ticker is a test symbol at the row's SIP instant."""
    raw = _raw(spark, root)
    kept = trades.drop_test_symbols(raw, _rules(spark, root), "ticker", "sip_timestamp")
    return kept.select("ticker", "sequence_number", "sip_timestamp", "file_name")


DROP_TEST_TICKERS_SQL = f"""
SELECT ticker, sequence_number, sip_timestamp, file_name FROM trade_prints t
WHERE NOT {TEST_AT_INSTANT.format(alias='t')}"""


def quarantine_invalid_trade_rows(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Invalid raw rows with the first failed check, as written to the quarantine location.

    The full rejected rows are written (partitioned by reason) under
    ``location``, a fresh folder under the shared folder when not given, and
    read back from there; without any, the result is empty.
    """
    location = location or catalog.new_work_dir(spark, "quarantine")
    rejected = trades.invalid_rows(_raw(spark, root))
    write_quarantine(rejected, location)
    return spark.read.schema(rejected.schema).parquet(location).select("file_name", "ticker", "sequence_number", "id", "reason")


def write_quarantine(rejected: DataFrame, location: str) -> None:
    """Appends rejected raw rows, with their reason, to a quarantine table."""
    rejected.write.mode("append").partitionBy("reason").parquet(location)


def quarantine_counts(rejected: DataFrame) -> DataFrame:
    """Rejected rows per delivered file and reason."""
    return rejected.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("rows"))


QUARANTINE_INVALID_TRADE_ROWS_SQL = """
SELECT file_name, ticker, sequence_number, id, reason FROM (
  SELECT *, CASE
    WHEN NOT (exchange BETWEEN 0 AND 21 OR exchange = 62) THEN 'exchange'
    WHEN trf_id IS NOT NULL AND NOT (trf_id BETWEEN 0 AND 21 OR trf_id = 62) THEN 'trf_id'
    WHEN NOT (tape BETWEEN 1 AND 3) THEN 'tape'
    WHEN NOT (conditions IS NULL OR conditions = ''
         OR (regexp_full_match(conditions, '\\[\\s*([0-9]+\\s*(,\\s*[0-9]+\\s*)*)?\\]')
             AND NOT list_contains(list_transform(string_split(""" + CONDITIONS_INNER + """, ','),
                                                  lambda x: x = '' OR TRY_CAST(x AS BIGINT) <= 255), false)))
      THEN 'conditions'
  END AS reason FROM trade_prints) WHERE reason IS NOT NULL"""


def label_trade_venues(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows with tape, exchange and reporting-facility names attached."""
    venues = catalog.table(spark, root, "venue_codes")
    participants = code_lists.venue_names(venues, "participant")
    tapes = code_lists.venue_names(venues, "tape")
    valid = trades.valid_rows(_raw(spark, root))
    trf = F.coalesce(F.col("trf_id"), F.lit(0)).cast("smallint")
    return valid.select(
        "ticker",
        "sequence_number",
        "exchange",
        code_lists.lookup(participants, "exchange").alias("exchange_name"),
        trf.alias("trf"),
        code_lists.lookup(participants, trf).alias("trf_name"),
        "tape",
        code_lists.lookup(tapes, "tape").alias("tape_name"),
    )


LABEL_TRADE_VENUES_SQL = VALID_PREFIX + """,
p AS (SELECT code, min(name) AS name FROM venue_codes WHERE kind = 'participant' GROUP BY code),
t AS (SELECT code, min(name) AS name FROM venue_codes WHERE kind = 'tape' GROUP BY code)
SELECT v.ticker, v.sequence_number, v.exchange, pe.name AS exchange_name,
  CAST(coalesce(v.trf_id, 0) AS SMALLINT) AS trf, pt.name AS trf_name, v.tape, t.name AS tape_name
FROM valid v
LEFT JOIN p pe ON pe.code = v.exchange
LEFT JOIN p pt ON pt.code = coalesce(v.trf_id, 0)
LEFT JOIN t ON t.code = v.tape"""


# ---------------------------------------------------------------- per-day counts


def test_symbol_activity(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows removed as test symbols, per ticker and New York trade date."""
    normalized = trades.normalize(trades.valid_rows(_raw(spark, root)))
    test_rows = normalized.where(_rules(spark, root).at_instant("ticker", "ts_ns"))
    return test_rows.groupBy("ticker", "trade_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("size").cast("long").alias("shares")
    )


TEST_SYMBOL_ACTIVITY_SQL = VALID_PREFIX + f"""
SELECT ticker, trade_date, count(*) AS rows, CAST(sum(shares) AS BIGINT) AS shares
FROM valid v WHERE {TEST_AT_INSTANT.format(alias='v')}
GROUP BY ALL"""


def corrected_trade_report(spark: SparkSession, root: str) -> DataFrame:
    """Corrected reports per ticker, New York trade date and correction code."""
    corrected = _stored(spark, root).where(F.col("correction") != 0)
    return corrected.groupBy("ticker", "trade_date", "correction").agg(F.count(F.lit(1)).alias("rows"))


CORRECTED_TRADE_REPORT_SQL = NONTEST_PREFIX + """
SELECT ticker, trade_date, CAST(coalesce(correction, 0) AS SMALLINT) AS correction, count(*) AS rows
FROM nontest WHERE coalesce(correction, 0) <> 0 GROUP BY ALL"""


def exclusion_reason():
    """Why a stored trade is left out of bars ('eligible' when it is not)."""
    return (
        F.when(F.col("correction") != 0, F.lit("correction"))
        .when(F.col("price") == 0, F.lit("zero_price"))
        .when(tf.has_excluded_condition("conditions"), F.lit("condition"))
        .otherwise(F.lit("eligible"))
    )


def excluded_trade_summary(spark: SparkSession, root: str) -> DataFrame:
    """Valid non-test rows per New York day by the first reason bars leave them out."""
    stored = _stored(spark, root).withColumn("reason", exclusion_reason())
    return stored.groupBy("trade_date", "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("size").cast("long").alias("shares")
    )


EXCLUDED_TRADE_SUMMARY_SQL = NONTEST_PREFIX + """
SELECT trade_date, CASE
    WHEN coalesce(correction, 0) <> 0 THEN 'correction'
    WHEN price = 0 THEN 'zero_price'
    WHEN list_has_any(conds, [4, 5, 13, 15, 16, 22, 29, 30, 32, 33, 38]::SMALLINT[]) THEN 'condition'
    ELSE 'eligible' END AS reason,
  count(*) AS rows, CAST(sum(shares) AS BIGINT) AS shares
FROM nontest GROUP BY ALL"""


def condition_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each sale-condition code per New York day, with label and exclusion flag.

    A code counts once per row; rows without conditions count under -1.
    Counts are aggregated first, so the label lookup touches one row per
    (day, code).
    """
    normalized = trades.normalize(trades.valid_rows(_raw(spark, root)))
    codes = F.when(F.size("conditions") == 0, F.array(F.lit(-1).cast("smallint"))).otherwise(
        F.array_distinct("conditions")
    )
    counts = (
        normalized.select("trade_date", F.explode(codes).alias("code"))
        .groupBy("trade_date", "code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    labels = code_lists.literal_map(catalog.table(spark, root, "condition_codes"), "code", "label")
    return counts.select(
        "trade_date",
        "code",
        code_lists.lookup(labels, "code").alias("label"),
        F.col("code").isin(EXCLUDED_CONDITIONS).alias("excluding"),
        "rows",
    )


CONDITION_CODE_COUNTS_SQL = VALID_PREFIX + """,
codes AS (
  SELECT trade_date, unnest(CASE WHEN len(conds) = 0 THEN [-1]::SMALLINT[] ELSE list_distinct(conds) END) AS code
  FROM valid)
SELECT c.trade_date, c.code, l.label,
  c.code IN (4, 5, 13, 15, 16, 22, 29, 30, 32, 33, 38) AS excluding, count(*) AS rows
FROM codes c LEFT JOIN condition_codes l ON l.code = c.code
GROUP BY ALL"""


def venue_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Eligible volume and trades per exchange and New York day, with the venue's share of the day."""
    names = code_lists.venue_names(catalog.table(spark, root, "venue_codes"), "participant")
    per_venue = _eligible(spark, root).groupBy("trade_date", "exchange").agg(
        F.sum("size").cast("long").alias("volume"), F.count(F.lit(1)).alias("trades")
    )
    day_total = F.sum("volume").over(Window.partitionBy("trade_date"))
    return per_venue.select(
        "trade_date",
        "exchange",
        code_lists.lookup(names, "exchange").alias("exchange_name"),
        "volume",
        "trades",
        F.when(day_total != 0, F.col("volume") / day_total.cast("double")).alias("volume_share"),
    )


VENUE_DAILY_VOLUME_SQL = ELIGIBLE_PREFIX + """,
p AS (SELECT code, min(name) AS name FROM venue_codes WHERE kind = 'participant' GROUP BY code),
per AS (SELECT trade_date, exchange, CAST(sum(shares) AS BIGINT) AS volume, count(*) AS trades
        FROM eligible GROUP BY ALL)
SELECT per.trade_date, per.exchange, p.name AS exchange_name, volume, trades,
  CASE WHEN sum(volume) OVER (PARTITION BY trade_date) = 0 THEN NULL
       ELSE volume / sum(volume) OVER (PARTITION BY trade_date) END AS volume_share
FROM per LEFT JOIN p ON p.code = per.exchange"""


def trf_reporting_latency(spark: SparkSession, root: str) -> DataFrame:
    """Exact delay of SIP time after participant time per reporting facility and day."""
    reported = _stored(spark, root, ("trf_id",)).where(
        F.col("trf_id").isNotNull() & F.col("ts_participant_ns").isNotNull()
    )
    return reported.groupBy("trade_date", "trf_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(latency_ns()).alias("min_delay_ns"),
        F.max(latency_ns()).alias("max_delay_ns"),
        F.avg(latency_ns().cast("double")).alias("mean_delay_ns"),
    )


TRF_REPORTING_LATENCY_SQL = NONTEST_PREFIX + """
SELECT trade_date, trf_id, count(*) AS rows,
  min(sip_timestamp - participant_timestamp) AS min_delay_ns,
  max(sip_timestamp - participant_timestamp) AS max_delay_ns,
  avg(CAST(sip_timestamp - participant_timestamp AS DOUBLE)) AS mean_delay_ns
FROM nontest WHERE trf_id IS NOT NULL AND coalesce(participant_timestamp, 0) <> 0
GROUP BY ALL"""


def trading_session():
    """'pre' before 09:30, 'regular' until 16:00, 'post' after, in New York wall-clock time."""
    from ticklake.codes import REGULAR_CLOSE_MINUTE, REGULAR_OPEN_MINUTE

    minute = clock.market_minute_of_day("ts")
    return (
        F.when(minute < REGULAR_OPEN_MINUTE, F.lit("pre"))
        .when(minute < REGULAR_CLOSE_MINUTE, F.lit("regular"))
        .otherwise(F.lit("post"))
    )


def session_volume_split(spark: SparkSession, root: str) -> DataFrame:
    """Eligible volume and trades per ticker and New York day, split by trading session."""
    sessions = _eligible(spark, root).withColumn("session", trading_session())
    return sessions.groupBy("ticker", "trade_date", "session").agg(
        F.sum("size").cast("long").alias("volume"), F.count(F.lit(1)).alias("trades")
    )


SESSION_VOLUME_SPLIT_SQL = ELIGIBLE_PREFIX + """,
s AS (SELECT *, CAST(timezone('America/New_York', to_timestamp(sip_timestamp // 1000000000)) AS TIME) AS wall
      FROM eligible)
SELECT ticker, trade_date,
  CASE WHEN wall < TIME '09:30:00' THEN 'pre' WHEN wall < TIME '16:00:00' THEN 'regular' ELSE 'post' END AS session,
  CAST(sum(shares) AS BIGINT) AS volume, count(*) AS trades
FROM s GROUP BY ALL"""


def official_open_close_prints(spark: SparkSession, root: str) -> DataFrame:
    """Official opening (condition 15) and closing (condition 16) prices per ticker and day."""
    stored = _stored(spark, root).where((F.col("correction") == 0) & (F.col("price") != 0))
    is_open = F.array_contains("conditions", OFFICIAL_OPEN_CONDITION)
    is_close = F.array_contains("conditions", OFFICIAL_CLOSE_CONDITION)
    official = stored.where(is_open | is_close).select(
        "ticker",
        "trade_date",
        "price",
        F.when(is_open, bars.order_key()).alias("open_key"),
        F.when(is_close, bars.order_key()).alias("close_key"),
    )
    return official.groupBy("ticker", "trade_date").agg(
        F.min_by("price", "open_key").alias("official_open"),
        F.max_by("price", "close_key").alias("official_close"),
    )


OFFICIAL_OPEN_CLOSE_PRINTS_SQL = NONTEST_PREFIX + """,
o AS (SELECT *, CAST(sip_timestamp AS HUGEINT) * 10000000000000000000 + sequence_number AS k
      FROM nontest WHERE coalesce(correction, 0) = 0 AND price <> 0
        AND (list_contains(conds, 15) OR list_contains(conds, 16)))
SELECT ticker, trade_date,
  arg_min(price, k) FILTER (WHERE list_contains(conds, 15)) AS official_open,
  arg_max(price, k) FILTER (WHERE list_contains(conds, 16)) AS official_close
FROM o GROUP BY ALL"""


# ---------------------------------------------------------------- delivery quality


def late_trade_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered in a later day's file than their New York trade date."""
    raw = _raw(spark, root).select(
        "file_name",
        clock.file_day("file_name").alias("file_day"),
        clock.market_date_of_ns("sip_timestamp").alias("trade_date"),
    )
    late = raw.where(F.col("file_day") > F.col("trade_date"))
    return late.groupBy("file_name", "trade_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.datediff("file_day", "trade_date")).cast("int").alias("days_late"),
    )


LATE_TRADE_REPORT_SQL = """
WITH r AS (SELECT file_name, CAST(substr(file_name, 1, 10) AS DATE) AS file_day,
  CAST(timezone('America/New_York', to_timestamp(sip_timestamp // 1000000000)) AS DATE) AS trade_date
  FROM trade_prints)
SELECT file_name, trade_date, count(*) AS rows, CAST(max(file_day - trade_date) AS INTEGER) AS days_late
FROM r WHERE file_day > trade_date GROUP BY ALL"""


def duplicate_trade_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sets of raw rows equal in all thirteen columns, with member and file counts."""
    raw = _raw(spark, root)
    groups = raw.groupBy(*RAW_TRADE_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct("file_name").alias("files")
    )
    return groups.where(F.col("copies") > 1).select(
        "ticker", "sequence_number", "sip_timestamp", "id", "price", "size", "copies", "files"
    )


DUPLICATE_TRADE_ROWS_SQL = """
SELECT ticker, sequence_number, sip_timestamp, id, price, size, copies, files FROM (
  SELECT ticker, conditions, correction, exchange, id, participant_timestamp, price, sequence_number,
    sip_timestamp, size, tape, trf_id, trf_timestamp, count(*) AS copies, count(DISTINCT file_name) AS files
  FROM trade_prints GROUP BY ALL) WHERE copies > 1"""


def file_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: rows by outcome of validation, test symbols, eligibility and lateness."""
    raw = _raw(spark, root)
    rules = _rules(spark, root)
    valid = tf.is_valid()
    conds = F.when(valid, tf.parse_conditions("conditions"))
    test = rules.at_instant("ticker", "sip_timestamp")
    eligible = valid & ~test & tf.is_eligible("correction", "price", conds)
    trade_date = clock.market_date_of_ns("sip_timestamp")
    return raw.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~valid).alias("invalid_rows"),
        F.count_if(valid & test).alias("test_rows"),
        F.count_if(eligible).alias("eligible_rows"),
        F.count_if(trade_date < clock.file_day("file_name")).alias("late_rows"),
        F.countDistinct(trade_date).alias("trade_dates"),
    )


FILE_QUALITY_SUMMARY_SQL = ELIGIBLE_PREFIX + f""",
per_file AS (
  SELECT file_name, count(*) AS rows,
    count(*) FILTER (WHERE CAST(timezone('America/New_York', to_timestamp(sip_timestamp // 1000000000)) AS DATE)
                           < CAST(substr(file_name, 1, 10) AS DATE)) AS late_rows,
    count(DISTINCT CAST(timezone('America/New_York', to_timestamp(sip_timestamp // 1000000000)) AS DATE)) AS trade_dates
  FROM trade_prints GROUP BY file_name),
v AS (SELECT file_name, count(*) AS valid_rows,
        count(*) FILTER (WHERE {TEST_AT_INSTANT.format(alias='valid')}) AS test_rows
      FROM valid GROUP BY file_name),
e AS (SELECT file_name, count(*) AS eligible_rows FROM eligible GROUP BY file_name)
SELECT p.file_name, p.rows, p.rows - coalesce(v.valid_rows, 0) AS invalid_rows,
  coalesce(v.test_rows, 0) AS test_rows, coalesce(e.eligible_rows, 0) AS eligible_rows,
  p.late_rows, p.trade_dates
FROM per_file p LEFT JOIN v USING (file_name) LEFT JOIN e USING (file_name)"""


def trade_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Normalised trade ids held by two or more distinct trades of one ticker and day."""
    distinct_rows = trades.valid_rows(_raw(spark, root)).select(*RAW_TRADE_COLUMNS).distinct()
    normalized = trades.normalize(distinct_rows)
    groups = normalized.groupBy("ticker", "trade_date", "id").agg(F.count(F.lit(1)).alias("trades"))
    return groups.where(F.col("trades") >= 2)


TRADE_ID_COLLISIONS_SQL = "WITH " + VALID_TRADES_CTE + """,
d AS (SELECT DISTINCT ticker, conditions, correction, exchange, id, participant_timestamp, price,
        sequence_number, sip_timestamp, size, tape, trf_id, trf_timestamp, trade_date FROM valid),
n AS (SELECT ticker, trade_date,
  CASE WHEN regexp_full_match(id, '[0-9]+')
        AND (length(ltrim(id, '0')) < 20
             OR (length(ltrim(id, '0')) = 20 AND ltrim(id, '0') <= '18446744073709551615'))
       THEN CAST(CASE WHEN ltrim(id, '0') = '' THEN '0' ELSE ltrim(id, '0') END AS DECIMAL(20,0))
       ELSE CAST(CAST(('0x' || substr(md5(id), 1, 16)) AS UBIGINT) AS DECIMAL(20,0)) END AS id
  FROM d)
SELECT ticker, trade_date, id, count(*) AS trades FROM n GROUP BY ALL HAVING count(*) >= 2"""


# ---------------------------------------------------------------- price and volume analytics


def trade_price_jumps(spark: SparkSession, root: str, threshold: float = 0.1) -> DataFrame:
    """Eligible trades whose price moves more than ``threshold`` from the ticker's previous trade that day.

    Copies of a row count as one trade.  The previous trade is found in two
    bounded steps so that no window group grows with a ticker's daily
    activity: a window over each (ticker, day, minute) finds it within the
    minute, and the first trade of a minute takes the last trade of the
    ticker's previous active minute that day, found by a window over
    one-row-per-minute summaries (at most 1440 rows per ticker and day).
    One hash distribution by (ticker, day, minute) serves the
    de-duplication, the in-minute window and the minute summaries.
    """
    minute = clock.floor_div("ts_ns", 60 * clock.NS_PER_SECOND)
    trades_ = (
        _eligible(spark, root)
        .select("ticker", "trade_date", "ts_ns", "seqnum", "price", minute.alias("minute"))
        .repartition("ticker", "trade_date", "minute")
        .dropDuplicates(["ticker", "trade_date", "minute", "ts_ns", "seqnum", "price"])
        .withColumn("k", bars.order_key())
    )
    in_minute = Window.partitionBy("ticker", "trade_date", "minute").orderBy("k")
    local = trades_.withColumn("prev_price", F.lag("price").over(in_minute)).withColumn(
        "first_in_minute", F.row_number().over(in_minute) == 1
    )
    minute_close = trades_.groupBy("ticker", "trade_date", "minute").agg(F.max_by("price", "k").alias("last_price"))
    by_minute = Window.partitionBy("ticker", "trade_date").orderBy("minute")
    carried = minute_close.select(
        "ticker", "trade_date", "minute", F.lag("last_price").over(by_minute).alias("carried_price")
    )
    joined = local.join(carried, ["ticker", "trade_date", "minute"], "left")
    prev = F.when(F.col("first_in_minute"), F.col("carried_price")).otherwise(F.col("prev_price"))
    jumps = joined.withColumn("prev_price", prev).where(
        F.col("prev_price").isNotNull() & (F.col("prev_price") != 0)
    )
    jump = F.col("price") / F.col("prev_price") - 1
    return jumps.where(F.abs(jump) > threshold).select(
        "ticker",
        F.col("seqnum").alias("sequence_number"),
        F.col("ts_ns").alias("sip_timestamp"),
        "price",
        "prev_price",
        jump.alias("jump"),
    )


TRADE_PRICE_JUMPS_SQL = ELIGIBLE_PREFIX + """,
d AS (SELECT DISTINCT ticker, trade_date, sip_timestamp, sequence_number, price FROM eligible),
l AS (SELECT *, lag(price) OVER (PARTITION BY ticker, trade_date ORDER BY sip_timestamp, sequence_number) AS prev_price
      FROM d)
SELECT ticker, sequence_number, sip_timestamp, price, prev_price, price / prev_price - 1 AS jump
FROM l WHERE prev_price IS NOT NULL AND prev_price <> 0 AND abs(price / prev_price - 1) > 0.1"""


def top_tickers_by_dollar_volume(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` tickers with the most traded value per New York day (ties by ticker)."""
    per_ticker = _eligible(spark, root).groupBy("trade_date", "ticker").agg(
        F.sum(F.col("price").cast(bars.PRICE_TYPE) * F.col("size")).alias("value"),
        F.sum("size").cast("long").alias("volume"),
    )
    order = Window.partitionBy("trade_date").orderBy(F.col("value").desc(), F.col("ticker").asc())
    ranked = per_ticker.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        "trade_date", F.col("rank").cast("int"), "ticker", F.col("value").cast("double").alias("liquidity"), "volume"
    )


TOP_TICKERS_BY_DOLLAR_VOLUME_SQL = ELIGIBLE_PREFIX + """,
per AS (SELECT trade_date, ticker, sum(CAST(price AS DECIMAL(18,6)) * shares) AS value,
        CAST(sum(shares) AS BIGINT) AS volume FROM eligible GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY value DESC, ticker ASC) AS rank FROM per)
SELECT trade_date, CAST(rank AS INTEGER) AS rank, ticker, CAST(value AS DOUBLE) AS liquidity, volume
FROM r WHERE rank <= 10"""


def half_hour_slot():
    """New York wall-clock half hour of a trade, as 'HH:MM'."""
    minute = clock.market_minute_of_day("ts")
    slot = minute - F.pmod(minute, F.lit(30))
    return F.format_string("%02d:%02d", clock.floor_div(slot, 60).cast("int"), F.pmod(slot, F.lit(60)))


def intraday_volume_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average share of a ticker's daily volume in each New York half hour.

    Days with zero volume are left out; a slot without trades on a day
    counts 0 for that day.
    """
    per_slot = (
        _eligible(spark, root)
        .withColumn("slot", half_hour_slot())
        .groupBy("ticker", "trade_date", "slot")
        .agg(F.sum("size").cast("long").alias("volume"))
    )
    day_volume = F.sum("volume").over(Window.partitionBy("ticker", "trade_date"))
    shares = per_slot.withColumn("day_volume", day_volume).where(F.col("day_volume") > 0)
    days = shares.groupBy("ticker").agg(F.countDistinct("trade_date").alias("days"))
    totals = shares.groupBy("ticker", "slot").agg(
        F.sum(F.col("volume") / F.col("day_volume").cast("double")).alias("share_sum")
    )
    return totals.join(days, "ticker").select(
        "ticker", "slot", "days", (F.col("share_sum") / F.col("days")).alias("avg_share")
    )


INTRADAY_VOLUME_PROFILE_SQL = ELIGIBLE_PREFIX + """,
s AS (SELECT ticker, trade_date,
        strftime(time_bucket(INTERVAL 30 MINUTE,
          timezone('America/New_York', to_timestamp(sip_timestamp // 1000000000))), '%H:%M') AS slot,
        shares FROM eligible),
per AS (SELECT ticker, trade_date, slot, sum(shares) AS volume FROM s GROUP BY ALL),
dv AS (SELECT *, sum(volume) OVER (PARTITION BY ticker, trade_date) AS day_volume FROM per),
pos AS (SELECT * FROM dv WHERE day_volume > 0),
days AS (SELECT ticker, count(DISTINCT trade_date) AS days FROM pos GROUP BY ticker)
SELECT pos.ticker, slot, days.days, sum(CAST(volume AS DOUBLE) / day_volume) / days.days AS avg_share
FROM pos JOIN days USING (ticker) GROUP BY pos.ticker, slot, days.days"""


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Close-to-close return of each day bar against the ticker's previous day bar."""
    daily = bars.bars_from_trades(_eligible(spark, root), bars.level("1d")).select("ticker", "ts", "close")
    w = Window.partitionBy("ticker").orderBy("ts")
    with_prev = daily.select(
        "ticker",
        "ts",
        F.lag("ts").over(w).alias("prev_ts"),
        "close",
        F.lag("close").over(w).alias("prev_close"),
    ).where(F.col("prev_ts").isNotNull())
    ret = F.when(F.col("prev_close") != 0, F.col("close") / F.col("prev_close") - 1)
    return with_prev.withColumn("ret", ret)


DAILY_RETURNS_SQL = ELIGIBLE_PREFIX + """,
d AS (SELECT ticker, trade_date AS ts,
        arg_max(price, CAST(sip_timestamp AS HUGEINT) * 10000000000000000000 + sequence_number) AS close
      FROM eligible GROUP BY ALL),
l AS (SELECT ticker, ts, lag(ts) OVER w AS prev_ts, close, lag(close) OVER w AS prev_close
      FROM d WINDOW w AS (PARTITION BY ticker ORDER BY ts))
SELECT ticker, ts, prev_ts, close, prev_close,
  CASE WHEN prev_close = 0 THEN NULL ELSE close / prev_close - 1 END AS ret
FROM l WHERE prev_ts IS NOT NULL"""


def bar_level_totals(spark: SparkSession, root: str) -> DataFrame:
    """Volume, traded value and count per ticker and New York year at every bar level.

    The levels are built as a cascade (each from the one below), so equal
    totals across levels show that no roll-up loses or doubles a trade.
    """
    state = bars.state_from_trades(_eligible(spark, root), bars.LEVELS[0])
    parts = []
    child = bars.LEVELS[0]
    for lv in bars.LEVELS:
        if lv is not child:
            state = bars.rollup(state, child, lv)
            child = lv
        year = F.year(clock.market_date_of_ts("ts")) if lv.intraday else F.year("ts")
        parts.append(
            state.groupBy(F.lit(lv.name).alias("resolution"), "ticker", year.alias("year")).agg(
                F.sum("volume").cast("long").alias("volume"),
                F.sum("liquidity").cast("double").alias("liquidity"),
                F.sum("count").cast("long").alias("count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("resolution", "ticker", F.col("year").cast("int"), "volume", "liquidity", "count")


BAR_LEVEL_TOTALS_SQL = ELIGIBLE_PREFIX + """,
t AS (SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year, CAST(sum(shares) AS BIGINT) AS volume,
        CAST(sum(CAST(price AS DECIMAL(18,6)) * shares) AS DOUBLE) AS liquidity, count(*) AS count
      FROM eligible GROUP BY ALL)
SELECT r.resolution, t.* FROM t CROSS JOIN (VALUES ('1s'), ('1m'), ('30m'), ('1d'), ('1mo'), ('1y')) r(resolution)"""


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected raw rows per delivered file and reason: the summary a load reports for its quarantine."""
    return quarantine_counts(trades.invalid_rows(_raw(spark, root)))


QUARANTINE_REPORT_SQL = f"""
SELECT file_name, reason, count(*) AS rows FROM ({QUARANTINE_INVALID_TRADE_ROWS_SQL}) GROUP BY ALL"""


def bar_invariant_violations(spark: SparkSession, root: str) -> DataFrame:
    """Bars of any level that break a bar invariant; an empty result is the expected outcome.

    Invariants: low <= open, close <= high; count >= 1; volume >= 0; VWAP,
    when set, between low and high.  The levels are built as a cascade, so
    the check also covers every roll-up.
    """
    state = bars.state_from_trades(_eligible(spark, root), bars.LEVELS[0])
    parts = []
    child = bars.LEVELS[0]
    for lv in bars.LEVELS:
        if lv is not child:
            state = bars.rollup(state, child, lv)
            child = lv
        finished = bars.finish(state)
        checks = [
            ("open_outside_range", (F.col("open") < F.col("low")) | (F.col("open") > F.col("high"))),
            ("close_outside_range", (F.col("close") < F.col("low")) | (F.col("close") > F.col("high"))),
            ("empty_bar", F.col("count") < 1),
            ("negative_volume", F.col("volume") < 0),
            (
                "vwap_outside_range",
                F.col("vwap").isNotNull()
                & ((F.col("vwap") < F.col("low") - 1e-9 * F.abs(F.col("low"))) | (F.col("vwap") > F.col("high") + 1e-9 * F.abs(F.col("high")))),
            ),
        ]
        failed = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())
        parts.append(
            finished.select(
                F.lit(lv.name).alias("resolution"),
                "ticker",
                bars.ts_as_instant(lv, "ts").alias("ts"),
                F.explode(failed).alias("violation"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from ticklake.functions.symbols import SymbolRules
from ticklake.operators import bars, periods
from ticklake.operators.periods import by_period, row_places
from ticklake.plans import catalog, loads
from ticklake.plans.stored_queries import merge_late_trades, new_store
from ticklake.sources.store import Store


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_groups_within_partitions_are_complete_and_need_no_shuffle(spark, tmp_path):
    rows = spark.range(1000).select((F.col("id") % 7).cast("int").alias("day"), (F.col("id") % 3).alias("key"))
    rows = rows.withColumn("day", F.when(F.col("day") > 0, F.col("day")))
    rows.write.partitionBy("day").parquet(f"{tmp_path}/t")
    count = lambda some: some.groupBy("day", "key").count()
    stored = spark.read.parquet(f"{tmp_path}/t")
    found = by_period(stored, "day", count)
    assert "Exchange" not in _plan(found)
    assert found.rdd.getNumPartitions() > 1
    assert sorted(map(str, found.collect())) == sorted(map(str, count(rows).collect()))


def test_rows_that_lie_together_by_day_are_told_from_spread_ones(spark):
    rows = spark.range(0, 800, 1, 8)
    day = (F.col("id") / 50).cast("int")
    counts, together = row_places(rows, day)
    assert together and counts == {n: 50 for n in range(16)}
    assert row_places(rows, F.col("id") % 16) == (counts, False)


def test_many_spread_rows_are_stored_from_where_they_lie(spark, monkeypatch):
    monkeypatch.setattr(periods, "ROWS_PER_FILE", 6)
    rows = spark.range(0, 800, 1, 8)
    assert row_places(rows, F.col("id") % 16) == ({n: 50 for n in range(16)}, True)
    assert not row_places(rows, F.col("id") % 20)[1]


def _raw_trades(spark):
    """Made-up trades: twenty on each of four days, each day's in its own file."""
    return spark.range(0, 80, 1, 4).selectExpr(
        "'X' AS ticker", "'[]' AS conditions", "0S AS correction", "1S AS exchange", "'1' AS id", "0L AS participant_timestamp", "1.0D AS price",
        "id AS sequence_number", "1704205800000000000 + id DIV 20 * 86400000000000 AS sip_timestamp", "1.0D AS size", "1S AS tape",
        "CAST(NULL AS SMALLINT) AS trf_id", "0L AS trf_timestamp", "concat('2024-01-0', 2 + id DIV 20, '.csv.gz') AS file_name",
    )


def test_late_trades_are_merged_without_moving_the_others(spark, monkeypatch):
    late = F.when(F.col("sequence_number") == 0, "2024-01-03.csv.gz").otherwise(F.col("file_name"))
    monkeypatch.setattr(catalog, "trade_prints", lambda *_: _raw_trades(spark).withColumn("file_name", late))
    monkeypatch.setattr(catalog, "symbol_rules", lambda *_: SymbolRules.default())
    placed, write = [], Store.write_state
    monkeypatch.setattr(Store, "write_state", lambda self, level, state, dealt=False: placed.append(dealt) or write(self, level, state, dealt))
    bars_found = merge_late_trades(spark, "").collect()
    assert placed == [True, True] and sorted(r["count"] for r in bars_found) == [20, 20, 20, 20]


def test_delivered_days_are_stored_from_where_they_lie(spark, monkeypatch):
    placed = []
    monkeypatch.setattr(Store, "write_trades", lambda self, trades, dealt=False: placed.append(dealt))
    raw = _raw_trades(spark)
    for rows in (raw, raw.repartition(40)):
        loads.store_rows(new_store(spark, "places"), rows.withColumn("batch", F.col("file_name")), SymbolRules.default(), levels=[])
    assert placed == [True, False]


def test_counted_contents_are_stored_where_they_were_counted(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(DataFrame, "hint", lambda self, name, *columns: stored.append(name) or self)
    store = new_store(spark, "contents")
    store.write_contents(spark.sql("SELECT 'a' AS file_name, X'00' AS digest, 2L AS rows, 'a~a' AS load"))
    assert stored == [] and spark.read.parquet(f"{store.root}/contents").select("file_name", "rows").collect() == [("a", 2)]


def test_live_rows_are_read_without_a_shuffle(spark):
    store = new_store(spark, "periods")
    load = "a~a"
    trades = spark.sql("SELECT 'a~a' AS load, 'X' AS ticker, 1704205800000000000 + id AS ts_ns, id AS seqnum, 1.0D AS price, 1L AS size FROM range(9)")
    store.write_state("1m", bars.state_from_trades(trades, bars.level("1m"), ("load",)))
    store.commit(spark.createDataFrame([("trades", "a", None, "file", load)], "relation string, batch string, day date, origin string, load string"))
    assert "SortMergeJoin" not in _plan(store.read_state("1m"))
    assert [(r.ticker, r["count"]) for r in store.read_bars("1m").collect()] == [("X", 9)]


def test_a_task_groups_bars_by_sorting_and_holds_its_rows_once(spark):
    """Made-up trades of one nanosecond: open and close are decided by sequence number, one without it decides nothing."""
    trades = spark.sql(
        "SELECT 'a~a' AS load, 'X' AS ticker, 1704205800000000000 AS ts_ns, IF(id = 3, NULL, (id + 4) % 9) AS seqnum, CAST(id AS DOUBLE) AS price, 1L AS size FROM range(9)"
    )
    state = bars.state_from_trades(trades.coalesce(1), bars.level("1s"), ("load",))
    day = bars.rollup(state, bars.level("1s"), bars.level("1d"), ("load",))
    assert "SortAggregate" in _plan(day) and "HashAggregate" not in _plan(day)
    [row] = day.collect()
    assert (row.open, row.close, row["count"]) == (5.0, 4.0, 9)
    assert [r[0] for r in day.select(bars.position_number("close_key")).collect()] == [1704205800000000000 * 10**19 + 8]

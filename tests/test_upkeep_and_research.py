"""Queries over a store's life and market research against their SQL statements, and sequences that must not change results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from conftest import ODD, SF, SMALL
from helpers import assert_same_rows, duck, duck_rows, spark_rows
from pyspark.sql import functions as F
from ticklake.operators import bars, price_sketches
from ticklake.plans import catalog, loads, research_queries, stored_queries, upkeep_queries
from ticklake.plans.sql_common import ELIGIBLE_PREFIX

TABLES = ["trade_prints", "trade_redeliveries", "symbol_rules", "ticker_details"]
UPKEEP = ["compact_all_levels", "reload_changed_file", "compact_and_reload_store", "quarantine_counts_after_ingest", "sync_changed_files"]
RESEARCH = ["securities_lost_to_test_rules", "industry_index_daily", "order_flow_imbalance"]


@pytest.fixture(scope="module", params=[SF, ODD], ids=["sf0.01", "odd"])
def some_files(request, tmp_path_factory):
    """A folder with about fifty delivered trade files, all that are delivered again among them.

    The queries load each file several times over, one folder per day, which
    takes minutes for a whole year.
    """
    folder, con = tmp_path_factory.mktemp("some-files"), duck(request.param, TABLES)
    kept = "WHERE hash(file_name) % 8 = 0 OR file_name IN (SELECT file_name FROM trade_redeliveries)"
    for table in TABLES:
        con.execute(f"COPY (SELECT * FROM {table} {kept if table == 'trade_prints' else ''}) TO '{folder}/{table}.parquet'")
    return str(folder)


@pytest.mark.parametrize("name", UPKEEP)
def test_upkeep_query_matches_sql(spark, name, some_files):
    expected = duck_rows(duck(some_files, TABLES), getattr(upkeep_queries, name.upper() + "_SQL"))
    assert_same_rows(spark_rows(getattr(upkeep_queries, name)(spark, some_files)), expected)


def test_sync_replaces_changed_files_alone_and_then_nothing(spark, some_files):
    raw, again = catalog.trade_prints(spark, some_files), catalog.table(spark, some_files, "trade_redeliveries")
    store, rules = stored_queries.new_store(spark, "sync"), catalog.symbol_rules(spark, some_files)
    loads.load_trades(store, raw, rules, levels=["1d"], contents=True)
    names = lambda: {r.load.rpartition("~")[0]: r.load for r in store.read_trades().select("load").distinct().collect()}
    before, landing = names(), upkeep_queries.latest_delivery(raw, again)
    changed = {r.file_name for r in loads.sync_trades(store, landing, rules, ["1d"]).where("action <> 'unchanged'").collect()}
    assert changed and {name for name, load in names().items() if before.get(name) != load} <= changed
    assert_same_rows(spark_rows(store.read_bars("1d")), duck_rows(duck(some_files, TABLES), upkeep_queries.RELOAD_CHANGED_FILE_SQL))
    assert {r.action for r in loads.sync_trades(store, landing, rules, ["1d"]).collect()} == {"unchanged"}


def test_price_quantiles_of_all_levels_are_close(spark, some_files):
    prices = {}
    for lv in bars.LEVEL_NAMES:
        sql = f"{ELIGIBLE_PREFIX} SELECT ticker, {stored_queries._instant_bucket(lv)} AS ts, list(price ORDER BY price) FROM eligible GROUP BY ALL"
        prices |= {(lv, ticker, ts): found for ticker, ts, found in duck_rows(duck(some_files, TABLES), sql)}
    rows = spark_rows(upkeep_queries.bar_price_quantiles(spark, some_files))
    assert len(rows) == len(prices) > 0
    for level, ticker, ts, count, *found in rows:
        assert count == len(prices[level, ticker, ts])
        _assert_close_quantiles(prices[level, ticker, ts], found)


def _assert_close_quantiles(prices, found):
    assert found == sorted(found)
    for q, price in zip((0.05, 0.5, 0.95), found):
        first, last = bisect_left(prices, price) + 1, bisect_right(prices, price)
        rank, slack = math.ceil(q * len(prices)), max(1, 0.02 * len(prices))
        assert first <= last and first - slack <= rank <= last + slack, q


def test_price_quantiles_of_busy_bars_are_close(spark):
    second = 1_700_000_000 * 10**9
    rows = spark.range(60_000).select(
        F.lit("A").alias("ticker"), (F.lit(second) + F.col("id") % 600 * 10**9).alias("ts_ns"), (F.round(F.exp(F.randn(5)), 2) + 1).alias("price"), (F.col("id") % 7).alias("load")
    ).cache()
    second_level, minute, day = map(bars.level, ("1s", "1m", "1d"))
    minutes = price_sketches.rollup_sketches(price_sketches.sketches_from_trades(rows, second_level, ("load",)), second_level, minute, ("load",))
    whole = price_sketches.rollup_sketches(minutes, minute, day, ("load",))
    found = price_sketches.price_quantiles(whole, {"p05": 0.05, "p50": 0.5, "p95": 0.95}).collect()
    assert len(found) == 1 and found[0]["count"] == 60_000
    _assert_close_quantiles(sorted(r.price for r in rows.collect()), list(found[0])[3:])


@pytest.mark.parametrize("folder", [SF, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name", RESEARCH)
def test_research_query_matches_sql(spark, name, folder):
    expected = duck_rows(duck(folder, TABLES), getattr(research_queries, name.upper() + "_SQL"))
    assert_same_rows(spark_rows(getattr(research_queries, name)(spark, folder)), expected)


def test_redelivery_replaces_trades_quarantine_and_loses_nothing(spark):
    raw, rules = catalog.trade_prints(spark, SMALL), catalog.symbol_rules(spark, SMALL)
    again = catalog.table(spark, SMALL, "trade_redeliveries")
    store, fresh = stored_queries.new_store(spark, "old"), stored_queries.new_store(spark, "fresh")
    loads.load_trades(store, raw, rules, levels=["1d"])
    store.compact_trades()
    loads.load_trades(store, again, rules, levels=["1d"], replace=True)
    loads.load_trades(fresh, raw.join(again.select("file_name").distinct(), "file_name", "left_anti").unionByName(again), rules, levels=["1d"])
    for read in ("read_trades", "read_quarantine"):
        assert_same_rows(*[spark_rows(getattr(s, read)().drop("load", "conditions")) for s in (store, fresh)])


def test_clean_rows_give_an_empty_quarantine(spark, tmp_path):
    from ticklake.operators import trades
    from ticklake.plans.trade_queries import quarantine_invalid_trade_rows

    trades.valid_rows(catalog.trade_prints(spark, SMALL)).write.parquet(f"{tmp_path}/trade_prints.parquet")
    assert quarantine_invalid_trade_rows(spark, str(tmp_path)).count() == 0


def test_a_refresh_reads_only_its_own_run(spark):
    store = stored_queries.new_store(spark, "plan")
    for month in ("2024-01", "2024-02"):
        rows = catalog.trade_prints(spark, SMALL).where(F.col("file_name").startswith(month))
        loads.load_trades(store, rows, catalog.symbol_rules(spark, SMALL), levels=["1d"])
    run = store.read_trades().select("load").first().load.rpartition("~")[2]
    plan = store.read_trades(run)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run" in plan and "Python" not in plan
    assert store.read_trades(run).where(~F.col("load").endswith(run)).count() == 0
    assert 0 < store.read_trades(run).count() < store.read_trades().count() and store.read_trades("another").count() == 0


def _stored_rows(spark, store, folder):
    return spark.read.parquet(f"{store.root}/{folder}").count()


def test_compaction_rewrites_only_new_loads(spark):
    raw, rules = catalog.trade_prints(spark, SMALL).where("file_name > '2023-05-15'"), catalog.symbol_rules(spark, SMALL)
    store, day = stored_queries.new_store(spark, "twice"), F.col("file_name").substr(1, 10)
    loads.load_trades(store, raw.where(day < "2023-06-01"), rules, levels=["1d"])
    written = _stored_rows(spark, store, "trades")
    store.compact_trades()
    assert _stored_rows(spark, store, "trades") == 2 * written == 2 * store.read_trades().count()
    store.compact_trades()
    assert _stored_rows(spark, store, "trades") == 2 * written
    loads.load_trades(store, raw.where(day.between("2023-06-01", "2023-06-05")), rules, levels=["1d"])
    added = _stored_rows(spark, store, "trades") - 2 * written
    store.compact_trades()
    assert added > 0 and _stored_rows(spark, store, "trades") == 2 * (written + added) == 2 * store.read_trades().count()

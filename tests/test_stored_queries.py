import pytest

from conftest import SF
from helpers import assert_same_rows, duck, duck_rows, spark_rows
from ticklake.plans import stored_queries as sq

TABLES = ["trade_prints", "symbol_rules", "ticker_details"]

CASES = [
    "build_bar_cascade",
    "sql_bar_views",
    "rollup_bars_from_state",
    "finalize_bar_state",
    "compact_bar_state",
    "refresh_bars_incremental",
    "merge_late_trades",
    "reload_trade_day",
    "replay_bar_batch",
    "ingest_trade_files",
    "ingest_ticker_files",
    "ticker_trades_in_range",
    "ticker_minute_bars_on_day",
]


@pytest.fixture(scope="module")
def con():
    return duck(SF, TABLES)


@pytest.mark.parametrize("name", CASES)
def test_stored_query_matches_sql(spark, con, name):
    expected = duck_rows(con, getattr(sq, name.upper() + "_SQL"))
    actual = spark_rows(getattr(sq, name)(spark, SF))
    assert_same_rows(actual, expected)


def test_chunked_load_equals_direct_bars(spark, con):
    from ticklake.plans import catalog, loads

    store = sq.new_store(spark, "chunked")
    raw = catalog.trade_prints(spark, SF)
    rules = catalog.symbol_rules(spark, SF)
    loaded = loads.load_trades(store, raw, rules, levels=["1d"], files_per_pass=120).files
    assert loaded == sorted(loaded)
    assert loads.load_trades(store, raw, rules, levels=["1d"]).files == []
    expected = duck_rows(con, sq.REFRESH_BARS_INCREMENTAL_SQL)
    assert_same_rows(spark_rows(store.read_bars("1d")), expected)

"""Hand-checked trades: ties, nanoseconds, exclusions and New York midnight."""

import datetime as dt

import pytest

from ticklake.functions.symbols import SymbolRules
from ticklake.operators import bars, tickers, trades
from ticklake.schemas import RAW_TRADE_SCHEMA
from pyspark.sql.types import StringType, StructField, StructType

# Made-up trade reports for one New York day (2024-01-02); epoch second
# 1704205800 is 09:30:00 in New York.
ROWS = [
    ("AAPL", "[]", None, 12, "101", 1704205800000000050, 10.0, 2, 1704205800000000100, 100.0, 3, None, None),
    ("AAPL", "[]", 0, 12, "102", 1704205800000000050, 10.5, 1, 1704205800000000100, 50.0, 3, None, None),
    ("AAPL", "[12,37]", None, 4, "A7X", 1704205800000000700, 11.0, 3, 1704205800000000900, 10.7, 3, 4, 1704205800000000800),
    ("AAPL", "[12,13]", None, 12, "104", None, 99.0, 4, 1704205800500000000, 100.0, 3, None, None),
    ("AAPL", "[]", 1, 12, "105", None, 1.0, 5, 1704205800600000000, 100.0, 3, None, None),
    ("AAPL", "[]", None, 12, "106", None, 0.0, 6, 1704205800700000000, 100.0, 3, None, None),
    ("AAPL", "[]", None, 11, "107", None, 9.0, 7, 1704205861000000000, 0.5, 3, None, None),
    ("AAPL", "[12]", None, 11, "108", None, 12.0, 8, 1704241800000000000, 40.0, 3, None, None),
    ("ZVZZT", "[]", None, 12, "109", None, 5.0, 9, 1704205800000000000, 1.0, 3, None, None),
]
SCHEMA = StructType(list(RAW_TRADE_SCHEMA.fields) + [StructField("file_name", StringType())])


@pytest.fixture(scope="module")
def eligible(spark):
    raw = spark.createDataFrame([r + ("2024-01-02.csv.gz",) for r in ROWS], SCHEMA)
    stored = trades.stored_trades(raw, SymbolRules.default())
    assert stored.count() == 8
    return trades.eligible(stored)


def test_second_bars(spark, eligible):
    got = {
        r.ts.astimezone(dt.timezone.utc): (r.open, r.high, r.low, r.close, r.volume, r.liquidity, r.vwap, r["count"])
        for r in bars.bars_from_trades(eligible, bars.level("1s")).collect()
    }
    utc = dt.timezone.utc
    assert got == {
        dt.datetime(2024, 1, 2, 14, 30, 0, tzinfo=utc): (10.5, 11.0, 10.0, 11.0, 160, 1635.0, 10.21875, 3),
        dt.datetime(2024, 1, 2, 14, 31, 1, tzinfo=utc): (9.0, 9.0, 9.0, 9.0, 0, 0.0, None, 1),
        dt.datetime(2024, 1, 3, 0, 30, 0, tzinfo=utc): (12.0, 12.0, 12.0, 12.0, 40, 480.0, 12.0, 1),
    }


def test_day_bar_from_cascade_equals_direct(spark, eligible):
    direct = bars.bars_from_trades(eligible, bars.level("1d")).collect()
    assert [(r.ts, r.open, r.high, r.low, r.close, r.volume, r.liquidity, r.vwap, r["count"]) for r in direct] == [
        (dt.date(2024, 1, 2), 10.5, 12.0, 9.0, 12.0, 200, 2115.0, 10.575, 5)
    ]
    state = bars.state_from_trades(eligible, bars.LEVELS[0])
    child = bars.LEVELS[0]
    for lv in bars.LEVELS[1:4]:
        state = bars.rollup(state, child, lv)
        child = lv
    assert bars.finish(state).collect() == direct


@pytest.mark.parametrize(
    "ticker, day, plain, anchored",
    [
        ("AAPL", "2024-01-02", False, False),
        ("ZVZZT", "2024-01-02", True, True),
        ("ATEST.A", "2024-01-02", True, True),
        ("CBOpA", "2024-01-02", True, True),
        ("CBOE", "2024-01-02", True, False),
        ("ZTSTF", "2024-01-02", True, False),
        ("CBO", "2010-01-01", False, False),
        ("CBO", "2010-01-02", True, True),
        ("ZZZ", "2022-12-31", True, True),
        ("ZZZ", "2023-01-01", False, False),
    ],
)
def test_symbol_rules_on_snapshot_days(spark, ticker, day, plain, anchored):
    df = spark.createDataFrame([(ticker, dt.date.fromisoformat(day))], "ticker string, day date")
    assert tickers.flag_pairs(df, SymbolRules.default()).first().is_test is plain
    assert tickers.flag_pairs(df, SymbolRules.default(anchored=True)).first().is_test is anchored


def test_trade_bound_is_new_york_midnight(spark):
    # A CBO trade one second after New York midnight on 2010-01-01 is a test
    # trade, while a snapshot dated that day is not.
    rules = SymbolRules.default()
    ns = (int(dt.datetime(2010, 1, 1, 5, 0, 1, tzinfo=dt.timezone.utc).timestamp())) * 10**9
    df = spark.createDataFrame([("CBO", ns)], "ticker string, ts_ns long")
    assert df.select(rules.at_instant("ticker", "ts_ns")).first()[0] is True
    before = spark.createDataFrame([("CBO", ns - 2 * 10**9)], "ticker string, ts_ns long")
    assert before.select(rules.at_instant("ticker", "ts_ns")).first()[0] is False


def test_sql_function_handles_backslashes(spark):
    rules = SymbolRules.default()
    rules.register_sql_function(spark, "golden_is_test")
    got = spark.sql("SELECT golden_is_test('ZZZ', DATE'2022-06-01'), golden_is_test('AAPL', DATE'2022-06-01')").first()
    assert tuple(got) == (True, False)
    anchored = SymbolRules.default(anchored=True)
    anchored.register_sql_function(spark, "golden_is_test_anchored")
    got = spark.sql(
        "SELECT golden_is_test_anchored('ZTST.WS.A', DATE'2024-01-02'), golden_is_test_anchored('ZTSTxWSxA', DATE'2024-01-02')"
    ).first()
    assert tuple(got) == (True, False)

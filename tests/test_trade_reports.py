import pytest

from conftest import ODD, SF
from helpers import assert_same_rows, duck, duck_rows, spark_rows
from ticklake.plans import trade_queries as tq

TABLES = ["trade_prints", "symbol_rules", "venue_codes", "condition_codes"]

CASES = [
    "eligible_trades",
    "normalize_trades",
    "drop_test_tickers",
    "quarantine_invalid_trade_rows",
    "label_trade_venues",
    "test_symbol_activity",
    "corrected_trade_report",
    "excluded_trade_summary",
    "condition_code_counts",
    "venue_daily_volume",
    "trf_reporting_latency",
    "session_volume_split",
    "official_open_close_prints",
    "late_trade_report",
    "duplicate_trade_rows",
    "file_quality_summary",
    "trade_id_collisions",
    "trade_price_jumps",
    "top_tickers_by_dollar_volume",
    "intraday_volume_profile",
    "daily_returns",
    "bar_level_totals",
    "quarantine_report",
]


@pytest.fixture(scope="module", params=[SF, ODD], ids=["sf0.01", "odd"])
def root(request):
    return request.param


@pytest.mark.parametrize("name", CASES)
def test_report_matches_sql(spark, root, name):
    con = duck(root, TABLES)
    expected = duck_rows(con, getattr(tq, name.upper() + "_SQL"))
    actual = spark_rows(getattr(tq, name)(spark, root))
    assert_same_rows(actual, expected)


def test_bars_keep_their_invariants(spark, root):
    assert tq.bar_invariant_violations(spark, root).count() == 0

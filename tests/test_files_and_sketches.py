import math

import pytest

from conftest import ODD, SF
from helpers import assert_same_rows, duck, duck_rows, spark_rows
from ticklake.plans import approx_queries as aq
from ticklake.plans import file_queries as fq
from ticklake.plans.sql_common import ELIGIBLE_PREFIX, NONTEST_PREFIX

TABLES = ["trade_prints", "symbol_rules", "landing_files", "loaded_partitions"]


@pytest.mark.parametrize("name", ["file_manifest", "pending_trade_files", "pending_ticker_files", "trade_day_coverage"])
@pytest.mark.parametrize("root", [SF, ODD], ids=["sf0.01", "odd"])
def test_file_query_matches_sql(spark, root, name):
    con = duck(root, TABLES)
    expected = duck_rows(con, getattr(fq, name.upper() + "_SQL"))
    actual = spark_rows(getattr(fq, name)(spark, root))
    assert_same_rows(actual, expected)


def test_pending_files_come_in_name_order(spark):
    names = [r.file_name for r in fq.pending_trade_files(spark, SF).collect()]
    assert names == sorted(names)


def test_distinct_tickers_within_five_percent(spark):
    con = duck(SF, TABLES)
    exact = dict(con.execute(aq.APPROX_DISTINCT_TICKERS_PER_DAY_SQL).fetchall())
    est = {r.trade_date: r.tickers for r in aq.approx_distinct_tickers_per_day(spark, SF).collect()}
    assert exact.keys() == est.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def _check_quantiles(values_by_key, estimates, qs):
    for key, values in values_by_key.items():
        values = sorted(values)
        n = len(values)
        for q, got in zip(qs, estimates[key]):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (key, q, got)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n, (key, q)


def test_trade_size_quantiles_within_rank_error(spark):
    con = duck(SF, TABLES)
    by_ticker = {}
    for t, s in con.execute(ELIGIBLE_PREFIX + " SELECT ticker, shares FROM eligible").fetchall():
        by_ticker.setdefault(t, []).append(s)
    est = {r.ticker: (r.p50, r.p90, r.p99) for r in aq.approx_trade_size_quantiles(spark, SF).collect()}
    assert est.keys() == by_ticker.keys()
    _check_quantiles(by_ticker, est, [0.5, 0.9, 0.99])


def test_latency_percentiles_within_rank_error(spark):
    con = duck(SF, TABLES)
    by_exchange = {}
    sql = NONTEST_PREFIX + """ SELECT exchange, sip_timestamp - participant_timestamp FROM nontest
        WHERE coalesce(participant_timestamp, 0) <> 0"""
    for e, d in con.execute(sql).fetchall():
        by_exchange.setdefault(e, []).append(d)
    rows = aq.approx_reporting_latency_percentiles(spark, SF).collect()
    assert {r.exchange: r.rows for r in rows} == {k: len(v) for k, v in by_exchange.items()}
    _check_quantiles(by_exchange, {r.exchange: (r.p50_ns, r.p99_ns) for r in rows}, [0.5, 0.99])


def test_heavy_hitters(spark):
    con = duck(SF, TABLES)
    counts = dict(con.execute(ELIGIBLE_PREFIX + " SELECT ticker, count(*) FROM eligible GROUP BY ALL").fetchall())
    total = sum(counts.values())
    got = {r.ticker: r.est_trades for r in aq.approx_top_tickers_by_trades(spark, SF).collect()}
    for t, n in counts.items():
        if n >= 0.01 * total:
            assert t in got
        if n < 0.005 * total:
            assert t not in got
    for t, est in got.items():
        assert abs(est - counts[t]) <= 0.001 * total

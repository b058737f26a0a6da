import datetime as dt

import pytest

from barmart.operators import metrics, reports
from tests.fixtures import F1, F2, F2_IDS, instruments, staged


@pytest.fixture()
def f1(spark):
    return metrics.market_metrics(staged(spark, F1)), instruments(spark, [(1, "AAA")])


def dates(df):
    return [r["trade_date"] for r in df.collect()]


def test_worst_returns_lists_nulls_first(f1):
    rows = reports.worst_returns(*f1).collect()
    assert rows[0]["trade_date"] == dt.date(2023, 12, 28) and rows[0]["return_pct"] is None
    assert rows[1]["trade_date"] == dt.date(2024, 1, 3) and rows[1]["return_pct"] == pytest.approx(-10)


def test_worst_returns_skip_nulls(f1):
    rows = reports.worst_returns(*f1, skip_nulls=True).collect()
    assert [r["trade_date"] for r in rows] == [dt.date(2024, 1, 3), dt.date(2024, 1, 4), dt.date(2023, 12, 29),
                                              dt.date(2024, 1, 5)]


def test_best_returns(f1):
    assert dates(reports.best_returns(*f1))[0] == dt.date(2024, 1, 5)


def test_deepest_drawdowns_break_ties_by_date(f1):
    assert dates(reports.deepest_drawdowns(*f1))[:2] == [dt.date(2024, 1, 3), dt.date(2024, 1, 4)]


def test_close_above_ma_is_a_level_test(f1):
    assert dates(reports.close_above_ma(*f1)) == [dt.date(2024, 1, 5), dt.date(2023, 12, 29)]


def test_yearly_means(f1):
    ret = {r["year"]: r["avg_return"] for r in reports.yearly_avg_return(*f1).collect()}
    vol = {r["year"]: r["avg_volatility"] for r in reports.yearly_volatility(*f1).collect()}
    assert ret["2023"] == pytest.approx(0.1) and ret["2024"] == pytest.approx(0.040741, abs=1e-6)
    assert vol["2023"] == pytest.approx(0) and vol["2024"] == pytest.approx(0.100354, abs=1e-6)


def test_extreme_moves(spark, f1):
    assert tuple(reports.extreme_moves(f1[0]).first()) == (2, 1, 3)
    thr = metrics.market_metrics(staged(spark, [r for r in F2 if r[0] == F2_IDS["THR"]]))
    assert tuple(reports.extreme_moves(thr).first()) == (0, 0, 0)


def test_extreme_moves_on_empty_mart_is_one_row_of_nulls(spark):
    empty = metrics.market_metrics(staged(spark, []))
    assert tuple(reports.extreme_moves(empty).collect()[0]) == (None, None, None)


def test_limits_apply_across_all_tickers(spark):
    bars = staged(spark, F1 + [(2, d, c * 2, v) for _, d, c, v in F1])
    dim = instruments(spark, [(1, "AAA"), (2, "BBB")])
    m = metrics.market_metrics(bars)
    top = reports.largest_drawdowns(m, dim, k=3).collect()
    assert len(top) == 3
    # Equal drawdowns: ticker then date break the tie.
    assert [(r["ticker"], r["trade_date"]) for r in top] == [
        ("AAA", dt.date(2024, 1, 3)), ("AAA", dt.date(2024, 1, 4)), ("BBB", dt.date(2024, 1, 3))]


def test_unmatched_instruments_drop_out(spark):
    m = metrics.market_metrics(staged(spark, F1 + [(9, d, c, v) for _, d, c, v in F1]))
    feed = reports.dashboard_feed(m, instruments(spark, [(1, "AAA")]))
    assert {r["ticker"] for r in feed.collect()} == {"AAA"}


def test_dashboard_filters_never_change_values(spark, f1):
    full = {r["trade_date"]: r for r in reports.dashboard_feed(*f1).collect()}
    part = reports.dashboard_feed(*f1, tickers=["AAA"], start="2024-01-04", end="2024-01-05").collect()
    assert sorted(r["trade_date"] for r in part) == [dt.date(2024, 1, 4), dt.date(2024, 1, 5)]
    for r in part:
        assert r == full[r["trade_date"]]


def test_latest_metrics_is_the_last_row_per_ticker(spark):
    bars = staged(spark, F1 + [(2, d, c * 2, v) for _, d, c, v in F1[:3]])
    m = metrics.market_metrics(bars)
    got = {r["ticker"]: r for r in reports.latest_metrics(m, instruments(spark, [(1, "AAA"), (2, "BBB")])).collect()}
    assert got["AAA"]["trade_date"] == dt.date(2024, 1, 5) and got["AAA"]["close"] == 121.0
    assert got["BBB"]["trade_date"] == dt.date(2024, 1, 3) and got["BBB"]["drawdown"] == pytest.approx(-0.1)


def test_dashboard_from_bars_reads_only_requested_tickers(spark):
    bars = staged(spark, F1 + [(2, d, c * 3, v) for _, d, c, v in F1])
    dim = instruments(spark, [(1, "AAA"), (2, "BBB")])
    full = reports.dashboard_feed(metrics.market_metrics(bars), dim, tickers=["BBB"], start="2024-01-01")
    fast = reports.dashboard_feed_from_bars(bars, dim, tickers=["BBB"], start="2024-01-01")
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, full.collect()))
    assert len(fast.collect()) == 3

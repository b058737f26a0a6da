import datetime as dt

import pytest

from barmart.operators import metrics
from tests.fixtures import F1, F2, F2_IDS, F3, day, staged

TOL = 1e-6


def by_date(df):
    return {r["trade_date"]: r for r in df.collect()}


def approx(v):
    return None if v is None else pytest.approx(v, abs=TOL)


def check(row, **expected):
    for col, want in expected.items():
        got = row[col]
        if want is None:
            assert got is None, (col, got)
        else:
            assert got == approx(want), (col, got, want)


def test_f1_ordinary_series(spark):
    m = by_date(metrics.market_metrics(staged(spark, F1)))
    exp = [
        (dt.date(2023, 12, 28), None, None, None, 0, 100, 1000, 1, 100, 0),
        (dt.date(2023, 12, 29), 0.1, 0.09531, 0, 0.1, 105, 1500, 1.333333, 110, 0),
        (dt.date(2024, 1, 3), -0.1, -0.105361, 0.1, -0.01, 103, 2000, 1.5, 110, -0.1),
        (dt.date(2024, 1, 4), 0, 0, 0.08165, -0.01, 102, 1500, 0, 110, -0.1),
        (dt.date(2024, 1, 5), 0.222222, 0.200671, 0.119412, 0.21, 105.8, 2000, 2, 121, 0),
    ]
    for d, ret, lr, vol, cum, ma, av, vr, peak, dd in exp:
        row = m[d]
        check(row, **{"return": ret}, log_return=lr, volatility_20=vol, volatility_50=vol,
              cumulative_return=cum, ma_20=ma, ma_50=ma, avg_volume_20=av, volume_ratio_20=vr,
              rolling_max_close=peak, drawdown=dd)
    assert m[dt.date(2024, 1, 4)]["log_return"] == 0.0


def test_f2_nulls_zeros_negatives(spark):
    m = metrics.market_metrics(staged(spark, F2)).collect()
    rows = {(r["instrument_id"], r["trade_date"]): r for r in m}
    n = F2_IDS
    expected = {
        (n["NUL"], 1): dict(close=None, ret=None, lr=None, vol=None, cum=None, ma=None, vr=None, dd=None),
        (n["NUL"], 2): dict(close=10, ret=None, lr=None, vol=None, cum=None, ma=10, vr=1, dd=0),
        (n["NUL"], 3): dict(close=None, ret=None, lr=None, vol=None, cum=None, ma=10, vr=None, dd=None),
        (n["NUL"], 4): dict(close=12, ret=None, lr=None, vol=None, cum=None, ma=11, vr=1.5, dd=0),
        (n["NUL"], 5): dict(close=15, ret=0.25, lr=0.223144, vol=0, cum=None, ma=12.333333, vr=1, dd=0),
        (n["ZER"], 1): dict(close=10, ret=None, lr=None, vol=None, cum=0, ma=10, vr=None, dd=0),
        (n["ZER"], 2): dict(close=0, ret=-1, lr=None, vol=0, cum=-1, ma=5, vr=None, dd=-1),
        (n["ZER"], 3): dict(close=5, ret=None, lr=None, vol=0, cum=-0.5, ma=5, vr=3, dd=-0.5),
        (n["ZF"], 1): dict(close=0, ret=None, lr=None, vol=None, cum=None, ma=0, vr=1, dd=None),
        (n["ZF"], 2): dict(close=5, ret=None, lr=None, vol=None, cum=None, ma=2.5, vr=1, dd=0),
        (n["NEG"], 1): dict(close=-2, ret=None, lr=None, vol=None, cum=0, ma=-2, vr=1, dd=0),
        (n["NEG"], 2): dict(close=-4, ret=1, lr=0.693147, vol=0, cum=1, ma=-3, vr=1, dd=1),
        (n["NEG"], 3): dict(close=2, ret=-1.5, lr=None, vol=1.25, cum=-2, ma=-1.333333, vr=1, dd=0),
        (n["THR"], 1): dict(close=100, ret=None, lr=None, vol=None, cum=0, ma=100, vr=1, dd=0),
        (n["THR"], 2): dict(close=102, ret=0.02, lr=0.019803, vol=0, cum=0.02, ma=101, vr=1, dd=0),
        (n["ONE"], 1): dict(close=7, ret=None, lr=None, vol=None, cum=0, ma=7, vr=1, dd=0),
    }
    assert len(rows) == len(expected)
    for (iid, i), e in expected.items():
        row = rows[(iid, day(i))]
        check(row, close=e["close"], **{"return": e["ret"]}, log_return=e["lr"], volatility_20=e["vol"],
              cumulative_return=e["cum"], ma_20=e["ma"], volume_ratio_20=e["vr"], drawdown=e["dd"])
    # Difference over divisor: exactly 0.02, not a hair above.
    assert rows[(n["THR"], day(2))]["return"] == 0.02


def test_f3_frame_edges(spark):
    m = by_date(metrics.market_metrics(staged(spark, F3)))
    exp = {
        20: (110.5, 110.5, 0.000455, 0.000455, 105, 1.904762),
        21: (111.5, 111, 0.000475, 0.000475, 115, 1.826087),
        22: (112.5, 111.5, 0.000467, 0.000495, 125, 1.76),
        50: (140.5, 125.5, 0.000297, 0.000931, 405, 1.234568),
        51: (141.5, 126.5, 0.000293, 0.000944, 415, 1.228916),
        52: (142.5, 127.5, 0.000289, 0.000928, 425, 1.223529),
        60: (150.5, 135.5, 0.000259, 0.000818, 505, 1.188119),
    }
    for i, (ma20, ma50, v20, v50, av, vr) in exp.items():
        check(m[day(i)], ma_20=ma20, ma_50=ma50, volatility_20=v20, volatility_50=v50,
              avg_volume_20=av, volume_ratio_20=vr)


def test_single_metric_operators_agree_with_the_mart(spark):
    bars = staged(spark, F1 + F2 + F3)
    mart = {(r["instrument_id"], r["trade_date"]): r for r in metrics.market_metrics(bars).collect()}
    singles = {
        "cumulative_return": metrics.cumulative_return, "ma_20": metrics.ma_20, "ma_50": metrics.ma_50,
        "avg_volume_20": metrics.avg_volume_20, "volume_ratio_20": metrics.volume_ratio_20,
        "rolling_max_close": metrics.rolling_max_close, "drawdown": metrics.drawdown,
        "volatility_20": metrics.volatility_20, "volatility_50": metrics.volatility_50,
        "log_return": metrics.log_return, "return": metrics.daily_return,
    }
    for col, fn in singles.items():
        for r in fn(bars).collect():
            want = mart[(r["instrument_id"], r["trade_date"])][col]
            assert (r[col] is None and want is None) or r[col] == approx(want), (col, r)


def test_mean_and_mean_square_give_the_population_variance(spark):
    bars = staged(spark, F3)
    df = metrics.rolling_mean_sq_return(metrics.rolling_mean_return(bars))
    vol = by_date(metrics.volatility_20(bars))
    for r in df.collect():
        if r["mean_return_20"] is None:
            continue
        var = max(r["mean_sq_return_20"] - r["mean_return_20"] ** 2, 0.0)
        assert var ** 0.5 == pytest.approx(vol[r["trade_date"]]["volatility_20"], abs=1e-9)


def test_first_close_keeps_a_null_baseline(spark):
    fc = by_date(metrics.first_close(staged(spark, [r for r in F2 if r[0] == F2_IDS["NUL"]])))
    assert all(r["first_close"] is None for r in fc.values())


def test_market_data_prev_close_skips_no_nulls(spark):
    md = by_date(metrics.market_data(staged(spark, [r for r in F2 if r[0] == F2_IDS["NUL"]])))
    assert [md[day(i)]["prev_close"] for i in range(1, 6)] == [None, None, 10.0, None, 12.0]


def test_instruments_do_not_affect_each_other(spark):
    alone = by_date(metrics.market_metrics(staged(spark, F1)))
    together = metrics.market_metrics(staged(spark, F1 + F3)).where("instrument_id = 1")
    for r in together.collect():
        assert r.asDict() == alone[r["trade_date"]].asDict()


def test_a_later_bar_never_changes_an_earlier_metric(spark):
    short = by_date(metrics.market_metrics(staged(spark, F3[:30])))
    full = by_date(metrics.market_metrics(staged(spark, F3)))
    for d, r in short.items():
        assert r.asDict() == full[d].asDict()


def test_result_ignores_row_order_and_partitioning(spark):
    bars = staged(spark, F1 + F2 + F3)
    a = sorted(map(tuple, metrics.market_metrics(bars).collect()), key=str)
    b = sorted(map(tuple, metrics.market_metrics(bars.orderBy("close").repartition(7)).collect()), key=str)
    assert a == b


def test_ma_crossover_compares_with_the_previous_row(spark):
    # Made-up series: below, above (crossing), above (no crossing), NULL, above (no crossing after NULL).
    rows = [(1, day(1), 10.0, 1), (1, day(2), 5.0, 1), (1, day(3), 20.0, 1), (1, day(4), 30.0, 1),
            (1, day(5), None, 1), (1, day(6), 40.0, 1), (1, day(7), 1.0, 1), (1, day(8), 50.0, 1)]
    got = [r["trade_date"] for r in metrics.ma_crossover(metrics.ma_20(staged(spark, rows))).collect()]
    assert sorted(got) == [day(3), day(8)]


def test_missing_dates_inside_each_span(spark):
    rows = [(1, day(1), 1.0, 1), (1, day(3), None, 1), (2, day(1), 1.0, 1), (2, day(2), 1.0, 1),
            (2, day(3), 1.0, 1), (2, day(5), 1.0, 1), (3, day(4), 1.0, 1)]
    got = sorted((r[0], r[1]) for r in metrics.missing_dates(staged(spark, rows)).collect())
    # Trading dates are days 1, 2, 3, 4, 5; instrument 1 spans 1..3, instrument 2 spans 1..5.
    assert got == [(1, day(2)), (2, day(4))]


def test_market_metrics_pass_over_the_frames_once(spark):
    plan = metrics.market_metrics(staged(spark, F1))._jdf.queryExecution().optimizedPlan().toString()
    # One window finds the previous close, one holds all frames.
    assert sum("Window [" in line for line in plan.splitlines()) == 2

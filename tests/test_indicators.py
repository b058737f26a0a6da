"""Indicators against plain loops and explicit searches on made-up series."""

import datetime as dt
import random

import pytest

from barmart.operators import indicators
from tests.compare import close

SCHEMA = "instrument_id long, trade_date date, open double, high double, low double, close double, volume long"


def alike(a, b):
    return all(close(x, y, 1e-11, 1e-11) for x, y in zip(a, b, strict=True))


def series(seed=3, sizes=(1, 7, 700, 1500), gaps=0.1):
    rng, rows = random.Random(seed), []
    for i, n in enumerate(sizes):
        day, price = dt.date(2015, 12, 25), 50.0
        for _ in range(n):
            day += dt.timedelta(rng.choice([1, 1, 1, 3, 40]) if n < 1000 else 1)
            price = max(0.01, price + rng.choice([-1, 0, 0.5, 1]) * rng.random())
            rows.append((i, day, price, price, price, None if rng.random() < gaps else price, 10))
    return rows + [(9, dt.date(2020, 2, 28), 0.0, 0.0, 0.0, None, None), (9, dt.date(2020, 2, 29), 0.0, 0.0, 0.0, 0.0, 1)]


def averages(rows):
    """The published recursion as a loop."""
    out, state = {}, {}
    for i, day, *_, close, _ in sorted(rows, key=lambda r: r[:2]):
        s = state.setdefault(i, {"close": None, "12": None, "26": None, "gain": None, "loss": None})
        if close is not None:
            step = lambda old, x, w: x if old is None else old + w * (x - old)
            if s["close"] is not None:
                change = close - s["close"]
                s["gain"], s["loss"] = step(s["gain"], max(change, 0), 1 / 14), step(s["loss"], max(-change, 0), 1 / 14)
            s.update({"close": close, "12": step(s["12"], close, 2 / 13), "26": step(s["26"], close, 2 / 27)})
        total = (s["gain"] or 0) + (s["loss"] or 0)
        out[i, day] = (s["12"], s["26"], 100 * s["gain"] / total if total else None)
    return out


def test_running_averages_equal_a_loop_over_many_blocks(spark):
    rows = series()
    got = {(r[0], r[1]): tuple(r[2:]) for r in indicators.trend_indicators(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    want = averages(rows)
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert alike(got[key], values), key


def test_later_bars_change_nothing_before_them(spark):
    rows = series(sizes=(600,))
    half = [r for r in rows if r[1] < dt.date(2018, 1, 1)]
    for job in (indicators.trend_indicators, indicators.trailing_returns):
        early = {tuple(r[:2]): tuple(r) for r in job(spark.createDataFrame(half, SCHEMA)).collect()}
        whole = {tuple(r[:2]): tuple(r) for r in job(spark.createDataFrame(rows, SCHEMA)).collect()}
        assert all(alike(whole[k], v) for k, v in early.items())


def test_trailing_returns_use_calendar_days(spark):
    days = {"2019-02-28": 10.0, "2019-12-30": 20.0, "2020-01-31": 40.0, "2020-02-28": 50.0, "2020-02-29": 80.0, "2020-03-31": 100.0}
    rows = [(1, dt.date.fromisoformat(d), c, c, c, c, 1) for d, c in days.items()] + [(1, dt.date(2020, 1, 15), 1.0, 1.0, 1.0, None, 1)]
    got = {str(r.trade_date): (r.return_1m, r.return_1y, r.return_ytd) for r in indicators.trailing_returns(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got["2020-03-31"] == (0.25, 9.0, 4.0)  # 29 February, the leap day; 28 February 2019; 30 December
    assert got["2020-02-29"] == (3.0, 7.0, 3.0)  # 30 December, as 15 January has no close; 28 February 2019
    assert got["2020-01-31"] == (1.0, None, 1.0) and got["2019-02-28"] == (None, None, None) and got["2020-01-15"] == (None, None, None)


def test_patterns_overlap_and_need_letters(spark):
    closes = [5, 4, 3, 2, 3, 2, 3, 3, 2]  # falls and rises: D D D U D U - D
    rows = [(1, dt.date(2024, 1, 1) + dt.timedelta(3 * k), c, c, c, float(c), 1) for k, c in enumerate(map(float, closes))]
    instruments = spark.createDataFrame([(1, "AAA")], "instrument_id long, ticker string")
    bars = spark.createDataFrame(rows, SCHEMA)
    got = {(r.pattern, r.start_date.day, r.end_date.day, r.pattern_return, r.next_return) for r in indicators.move_patterns(bars, instruments, ["DU", "DDDU", "D"]).collect()}
    day = lambda k: 1 + 3 * k
    assert {g[:3] for g in got} == {("DU", day(3), day(4)), ("DU", day(5), day(6)), ("DDDU", day(1), day(4)), *(("D", day(k), day(k)) for k in (1, 2, 3, 5, 8))}
    values = {g[:3]: g[3:] for g in got}
    assert alike(values["DDDU", day(1), day(4)], (3 / 5 - 1, 2 / 3 - 1)) and values["D", day(8), day(8)][1] is None
    with pytest.raises(ValueError):
        indicators.move_patterns(bars, instruments, ["DX"])

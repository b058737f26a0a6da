"""Quantiles of returns within their stated rank error, and spans that end between trading days."""

import datetime as dt
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from barmart.operators import market, metrics

BARS = "instrument_id long, trade_date date, close double"
SHARES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def test_quantiles_keep_their_rank_error_in_all_totals(spark):
    rng, rows = random.Random(6), []
    for i, n in [(1, 9000), (2, 2500), (3, 40), (4, 1), (5, 300)]:
        rows += [(i, dt.date(2000, 1, 1) + dt.timedelta(k), None if rng.random() < 0.01 else rng.choice([1.0, 2.0, rng.random() + 0.5])) for k in range(n)]
    bars = spark.createDataFrame(rows, BARS).repartition(6)
    names = spark.createDataFrame([(i, f"T{i}") for i in (1, 2, 3, 4)], "instrument_id long, ticker string")  # 5 is in no dimension
    groups = defaultdict(list)
    for r in metrics.daily_return(bars).where("return IS NOT NULL AND instrument_id <> 5").collect():
        ticker, year = f"T{r.instrument_id}", str(r.trade_date.year)
        for key in ((ticker, year), (ticker, None), (None, year), (None, None)):
            groups[key].append(r["return"])
    got = market.return_quantiles(bars, names).collect()
    assert {(r.ticker, r.year): r.days for r in got} == {k: len(v) for k, v in groups.items()} and len(got) == len(groups)
    for r in got:
        values = sorted(groups[r.ticker, r.year])
        for name, p in SHARES.items():
            assert r[name] in values
            assert bisect_left(values, r[name]) / len(values) <= p + 0.001 and bisect_right(values, r[name]) / len(values) >= p - 0.001


def test_breadth_of_instruments_that_come_and_go(spark):
    day = lambda d: dt.date(2024, 1, d)
    rows = [(1, day(1), 5.0), (1, day(2), 4.0), (1, day(5), 6.0), (2, day(2), None), (2, day(3), 3.0), (3, day(3), 9.0), (3, day(4), 8.0), (1, day(8), 6.0)]
    got = {r.trade_date.day: tuple(r)[1:6] for r in market.market_breadth(spark.createDataFrame(rows, BARS)).collect()}
    # listed, advancing, declining, unchanged, in_slump
    assert got == {1: (1, 0, 0, 0, 0), 2: (2, 0, 1, 0, 1), 3: (3, 0, 0, 0, 1), 4: (2, 0, 1, 0, 2), 5: (1, 1, 0, 0, 0), 8: (1, 0, 0, 1, 0)}


@pytest.mark.parametrize("job", [market.market_breadth, lambda b: market.activity_totals(b, b.selectExpr("instrument_id", "'X' AS exchange"))])
def test_no_bars(spark, job):
    assert job(spark.createDataFrame([], BARS + ", volume long")).collect() == []

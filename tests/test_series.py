"""Slumps, period bars, raw history and the published dashboard table on small series."""

import datetime as dt

from barmart import schemas as S
from barmart.operators import ingest, reports, series
from barmart.plans import pipelines
from barmart.sources import Warehouse
from tests.fixtures import day, instruments, staged
from tests.pipeline_inputs import candles, runs

T = dt.datetime(2024, 3, 1, 9)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_slumps_end_at_the_first_close_that_reaches_the_peak(spark):
    closes = [10.0, 8.0, None, 6.0, 6.0, 10.0, 12.0, 9.0]
    bars = staged(spark, [(1, day(i), c, 1) for i, c in enumerate(closes)] + [(2, day(0), 5.0, 1), (2, day(1), 4.0, 1)])
    assert rows(series.drawdown_episodes(bars, instruments(spark, [(1, "AAA")]))) == [
        ("AAA", day(0), 10.0, day(3), 6.0, day(5), 6.0 / 10.0 - 1, 3),
        ("AAA", day(6), 12.0, day(7), 9.0, None, 9.0 / 12.0 - 1, 1),
    ]


def test_period_bars_skip_nulls_and_compare_across_empty_periods(spark):
    bars = staged(spark, [(1, dt.date(2024, 1, 30), None, None), (1, dt.date(2024, 1, 31), 10.0, 5),
                          (1, dt.date(2024, 3, 1), 12.0, 7), (1, dt.date(2024, 3, 4), None, 1)])
    got = rows(series.period_bars(bars, instruments(spark, [(1, "AAA")]), periods=("month",)))
    assert got == [
        ("AAA", "month", dt.date(2024, 1, 1), 10.0, 10.0, 10.0, 10.0, 5, 2, None),
        ("AAA", "month", dt.date(2024, 3, 1), 12.0, 12.0, 12.0, 12.0, 8, 2, 2.0 / 10.0),
    ]


def test_raw_history_opens_a_version_only_for_new_values(spark):
    closes = [1.0, 1.0, 2.0, 1.0]
    landed = candles(spark, [(i, "AAA", "2024-01-02", c) for i, c in enumerate(closes)])
    times = [T + dt.timedelta(days=i) for i in range(4)]
    log = runs(spark, [(i, "api", "AAA", None, None, t) for i, t in enumerate(times)])
    got = ingest.raw_history(landed, log).select("close", "valid_from", "valid_to").orderBy("valid_from").collect()
    assert list(map(tuple, got)) == [(1.0, times[0], times[2]), (2.0, times[2], times[3]), (1.0, times[3], None)]


def test_a_published_dashboard_follows_every_later_load(spark, scratch):
    wh = Warehouse(spark, scratch)
    for i, ticker in enumerate(["AAA", "BBB"]):
        landed = candles(spark, [(i, ticker, "2024-01-02", 1.0), (i, ticker, "2024-01-03", 2.0)])
        log = runs(spark, [(i, "api", ticker, None, None, T)])
        pipelines.incremental_load(wh, landed, log, now=T, dashboard=i == 0)
        want = reports.dashboard_feed(wh.read(S.MART_MARKET_METRICS), wh.read(S.STG_INSTRUMENTS))
        assert rows(wh.read(S.DASHBOARD_FEED)) == rows(want)
    assert wh.read(S.DASHBOARD_FEED).count() == 4


def test_loading_the_same_runs_again_leaves_staging_and_marts_in_place(spark, scratch):
    wh = Warehouse(spark, scratch)
    landed = candles(spark, [(1, "AAA", "2023-12-29", 1.0), (1, "AAA", "2024-01-03", 2.0)])
    log = runs(spark, [(1, "api", "AAA", None, None, T)])
    pipelines.incremental_load(wh, landed, log, now=T)
    before = wh.snapshot().tables
    pipelines.incremental_load(wh, landed, log, now=T)
    after = wh.snapshot().tables
    assert all(after[n] == before[n] for n in (S.STG_BARS_DAILY, S.MART_MARKET_DATA, S.MART_MARKET_METRICS))

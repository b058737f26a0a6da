"""The storage period stays with the warehouse, dates are strict, and ticker lists load without a run log."""

import datetime as dt

import pytest

from barmart import schemas as S
from barmart.operators import ingest
from barmart.plans import pipelines
from barmart.sources import Warehouse
from barmart.sources.warehouse import StoragePeriodError
from tests.pipeline_inputs import candles, runs

T = dt.datetime(2024, 3, 1, 9)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize(("stored", "other"), [("year", "month"), ("month", "year")])
def test_another_period_is_refused_until_the_tables_are_rewritten(spark, scratch, stored, other):
    landed = candles(spark, [(1, "AAA", f"2024-{m:02d}-02", float(m)) for m in (1, 2)])
    log = runs(spark, [(1, "api", "AAA", None, None, T)])
    pipelines.incremental_load(Warehouse(spark, scratch, period=stored), landed, log, now=T)
    wh = Warehouse(spark, scratch)
    seq, before = wh.snapshot().seq, {n: rows(wh.read(n)) for n in S.WAREHOUSE_TABLES}
    with pytest.raises(StoragePeriodError):
        Warehouse(spark, scratch, period=other)
    assert wh.period == stored and wh.snapshot().seq == seq
    pipelines.change_period(wh, other)
    again = Warehouse(spark, scratch, period=other)
    assert len(again.snapshot().tables[S.RAW_BARS_DAILY]["partitions"]) == (2 if other == "month" else 1)
    pipelines.incremental_load(again, landed, log, now=T)
    assert {n: rows(again.read(n)) for n in S.WAREHOUSE_TABLES} == before


@pytest.mark.parametrize("begin", [" 2024-01-15 00:00:00", "2024", "2024-01", "2024-1-15"])
def test_malformed_dates_fail(spark, scratch, begin):
    landed = candles(spark, [(1, "AAA", begin, 1.0)])
    with pytest.raises(Exception, match="unparseable candle begin"):
        ingest.normalize_candles(landed).collect()
    with pytest.raises(Exception, match="unparseable candle begin"):
        pipelines.load_raw_bars(Warehouse(spark, scratch), landed, runs(spark, [(1, "api", "AAA", None, None, T)]))


def test_load_tickers_for_a_date_range(spark, scratch):
    landed = candles(spark, [(1, "AAA", "2024-01-02", 1.0), (2, "BBB", "2024-01-03", 2.0), (3, "CCC", "2024-01-03", 3.0), (3, "AAA", "2023-12-29", 4.0)])
    wh = Warehouse(spark, scratch)
    for _ in range(2):
        res = pipelines.load_tickers(wh, landed, " aaa,BBB,, zzz", "2024-01-01", "2024-02-01", source="alt", now=T)
        assert rows(res.checks["load_report"]) == [("AAA", 1), ("BBB", 1), ("ZZZ", 0)]
        assert sorted((r.source, r.ticker, r.close) for r in wh.read(S.RAW_BARS_DAILY).collect()) == [("alt", "AAA", 1.0), ("alt", "BBB", 2.0)]
        assert res.table.count() == 2
    with pytest.raises(ValueError):
        pipelines.load_tickers(wh, landed, " , ")

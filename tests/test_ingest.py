import datetime as dt
import math

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from barmart import schemas as S
from barmart.operators import ingest
from tests.pipeline_inputs import candles, runs

T1 = dt.datetime(2024, 2, 1, 10, 0, 0)


def test_ticker_list_parsing():
    assert ingest.parse_ticker_list(" aaa, ,Bbb,") == ["AAA", "BBB"]
    assert ingest.parse_ticker_list("a,A, a ") == ["A"]
    with pytest.raises(ingest.EmptyTickerList):
        ingest.parse_ticker_list(" , ")


def test_parse_run_tickers_positions_and_empty_runs(spark):
    lr = runs(spark, [(1, "api", " gkqq, ,GWJF,gkqq, fyyb,", None, None, T1), (2, "api", " , ,", None, None, T1),
                      (3, "api", "", None, None, T1)])
    got = sorted(tuple(r) for r in ingest.parse_run_tickers(lr).collect())
    assert got == [(1, "FYYB", 4), (1, "GKQQ", 1), (1, "GWJF", 2)]
    assert sorted(r["run_id"] for r in ingest.runs_without_tickers(lr).collect()) == [2, 3]


def test_select_universe_bounds_are_inclusive(spark):
    c = candles(spark, [(1, "AAA", "2024-01-02", 1.0), (1, "AAA", "2024-01-03", 1.0), (1, "AAA", "2024-01-05", 1.0),
                        (1, "AAA", "2024-01-06", 1.0), (1, "BBB", "2024-01-03", 1.0), (1, "CCC", "2024-01-03", 1.0)])
    got = ingest.select_universe(c, " aaa, ,Bbb,", start="2024-01-03", end="2024-01-05")
    assert sorted((r["ticker"], r["begin"][:10]) for r in got.collect()) == [
        ("AAA", "2024-01-03"), ("AAA", "2024-01-05"), ("BBB", "2024-01-03")]
    assert got.columns == [f.name for f in S.CANDLE_SCHEMA.fields]
    with pytest.raises(ingest.EmptyTickerList):
        ingest.select_universe(c, " , ")


def test_normalize_candles(spark):
    c = candles(spark, [(1, "AAA", "2024-01-03", float("nan"), None)])
    row = ingest.normalize_candles(c).first()
    assert row["trade_date"] == dt.date(2024, 1, 3) and row["close"] is None and row["volume"] is None


def test_unparseable_begin_fails_the_load(spark):
    # Made-up corrupted record: begin is not a timestamp.
    bad = spark.createDataFrame([(1, "AAA", "junk", "junk", 1.0, 1.0, 1.0, 1.0, 1.0, 1, T1)], S.CANDLE_SCHEMA)
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingest.normalize_candles(bad).collect()
    lr = runs(spark, [(1, "api", "AAA", None, None, T1)])
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingest.requested_bars(bad, lr).collect()


def test_load_report_counts_zeros_and_repeats(spark):
    lr = runs(spark, [(1, "api", "aaa,bbb,aaa", None, None, T1), (2, "api", " ", None, None, T1)])
    c = candles(spark, [(1, "AAA", "2024-01-03", 1.0), (1, "AAA", "2024-01-03", 1.0), (1, "CCC", "2024-01-03", 1.0),
                        (2, "AAA", "2024-01-03", 1.0)])
    got = sorted(tuple(r) for r in ingest.load_report(lr, c).collect())
    assert got == [(1, "AAA", 2), (1, "BBB", 0)]


def test_combine_batches_keeps_duplicates_and_drops_unknown_runs(spark):
    lr = runs(spark, [(1, "api", "AAA", None, None, T1)])
    c = candles(spark, [(1, "AAA", "2024-01-03", 1.0), (1, "AAA", "2024-01-03", 1.0), (9, "AAA", "2024-01-03", 1.0)])
    got = ingest.combine_batches(c, lr).collect()
    assert len(got) == 2 and all(r["source"] == "api" and r["started_at"] == T1 for r in got)


def test_requested_bars_keep_run_dates(spark):
    lr = runs(spark, [(1, "api", "AAA", "2024-01-03", "2024-01-05", T1), (2, "alt", "aaa", None, None,
                                                                          dt.datetime(2024, 1, 4, 23, 0, 0))])
    c = candles(spark, [(1, "AAA", d, 1.0) for d in ["2024-01-02", "2024-01-03", "2024-01-05", "2024-01-06"]]
                + [(2, "AAA", d, 1.0) for d in ["2009-12-31", "2010-01-01", "2024-01-04", "2024-01-05"]])
    got = sorted((r["run_id"], str(r["trade_date"])) for r in ingest.requested_bars(c, lr).collect())
    assert got == [(1, "2024-01-03"), (1, "2024-01-05"), (2, "2010-01-01"), (2, "2024-01-04")]


def test_upsert_raw_last_write_wins_and_is_idempotent(spark):
    now = dt.datetime(2024, 3, 1)
    existing = spark.createDataFrame(
        [("api", "AAA", dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1, dt.datetime(2024, 1, 2)),
         ("api", "AAA", dt.date(2024, 1, 1), 2.0, 2.0, 2.0, 2.0, 2, dt.datetime(2024, 1, 1))], S.RAW_BARS_SCHEMA)
    lr = runs(spark, [(1, "api", "AAA", None, None, T1), (2, "api", "AAA", None, None, T1 + dt.timedelta(hours=1))])
    c = candles(spark, [(2, "AAA", "2024-01-02", None, None), (1, "AAA", "2024-01-02", 9.0),
                        (1, "AAA", "2024-01-03", 3.0), (1, "AAA", "2024-01-03", 4.0)])
    merged = ingest.upsert_raw_bars(existing, c, lr, now)
    rows = {r["trade_date"]: r for r in merged.collect()}
    assert rows[dt.date(2024, 1, 2)]["close"] is None and rows[dt.date(2024, 1, 2)]["volume"] is None
    assert rows[dt.date(2024, 1, 3)]["close"] == 4.0 and rows[dt.date(2024, 1, 3)]["ingested_at"] == now
    assert rows[dt.date(2024, 1, 1)]["close"] == 2.0
    again = ingest.upsert_raw_bars(merged, c, lr, now)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)
    assert not any(isinstance(v, float) and math.isnan(v) for r in merged.collect() for v in r)


def test_concat_batches_keeps_duplicates(spark):
    a = ingest.normalize_candles(candles(spark, [(1, "AAA", "2024-01-03", 1.0)]))
    b = ingest.normalize_candles(candles(spark, [(2, "AAA", "2024-01-03", 1.0), (2, "BBB", "2024-01-03", 2.0)]))
    empty = ingest.normalize_candles(candles(spark, []))
    assert ingest.concat_batches(a, b, empty).count() == 3
    assert ingest.concat_batches() is None


def test_a_watch_list_without_tickers_is_an_error(spark):
    watch = spark.createDataFrame([(" ",), ("",), (None,)], "ticker string")
    landed = spark.createDataFrame([(1, "A", "2024-01-02 00:00:00")], "run_id long, ticker string, begin string")
    for empty in (watch, watch.limit(0)):
        with pytest.raises(ingest.EmptyTickerList):
            ingest.select_universe(landed, empty)

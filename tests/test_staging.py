import datetime as dt

from barmart import schemas as S
from barmart.operators import staging
from barmart.operators.numbering import number_rows

NOW = dt.datetime(2024, 5, 1)


def raw(spark, rows):
    return spark.createDataFrame(rows, S.RAW_BARS_SCHEMA)


def r(source, ticker, d, close, ingested):
    return (source, ticker, d, close, close, close, close, 1, ingested)


def test_extract_keeps_untidy_tickers_as_stored(spark):
    # Made-up hand entries: case, spaces, a no-break space and blanks.
    rows = [r("m", t, dt.date(2024, 1, 1), 1.0, NOW) for t in ["abc", " ABC", "ABC", "  ", "", " ABC"]]
    got = sorted(x["ticker"] for x in staging.extract_instruments(raw(spark, rows), "X", "RUB").collect())
    assert got == [" ABC", "ABC", "abc", " ABC"]


def test_upsert_instruments_numbers_new_tickers_after_the_max(spark):
    dim = spark.createDataFrame([(7, "MMM", "X", "RUB", dt.datetime(2020, 1, 1))], S.INSTRUMENTS_SCHEMA)
    cand = spark.createDataFrame([("ZZZ", "X", "RUB"), ("AAA", "X", "RUB"), ("MMM", "X", "RUB")],
                                 "ticker string, exchange string, currency string")
    out = {x["ticker"]: x for x in staging.upsert_instruments(dim, cand, NOW).collect()}
    assert out["MMM"]["instrument_id"] == 7 and out["MMM"]["created_at"] == dt.datetime(2020, 1, 1)
    assert out["AAA"]["instrument_id"] == 8 and out["ZZZ"]["instrument_id"] == 9
    assert out["AAA"]["created_at"] == NOW
    empty = spark.createDataFrame([], S.INSTRUMENTS_SCHEMA)
    assert sorted(x["instrument_id"] for x in staging.upsert_instruments(empty, cand, NOW).collect()) == [1, 2, 3]
    again = staging.upsert_instruments(staging.upsert_instruments(dim, cand, NOW), cand, NOW)
    assert again.count() == 3


def test_resolve_prefers_latest_ingestion_then_lowest_source(spark):
    d = dt.date(2024, 1, 2)
    rows = [r("b", "AAA", d, 1.0, NOW), r("a", "AAA", d, 2.0, NOW), r("c", "AAA", d, 3.0, NOW - dt.timedelta(1)),
            r("z", "BBB", d, 4.0, NOW - dt.timedelta(1)), r("y", "BBB", d, 5.0, NOW)]
    got = {x["ticker"]: (x["source"], x["close"]) for x in staging.resolve_raw_sources(raw(spark, rows)).collect()}
    assert got == {"AAA": ("a", 2.0), "BBB": ("y", 5.0)}


def test_stage_and_upsert_never_deletes_and_replaces_whole_rows(spark):
    dim = spark.createDataFrame([(1, "AAA", "X", "RUB", NOW), (2, "BBB", "X", "RUB", NOW)], S.INSTRUMENTS_SCHEMA)
    old = spark.createDataFrame([(1, dt.date(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1),
                                 (1, dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1),
                                 (3, dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1)], S.STAGED_BARS_SCHEMA)
    rows = [("api", "AAA", dt.date(2024, 1, 2), None, None, None, None, None, NOW),
            r("api", "BBB", dt.date(2024, 1, 3), 5.0, NOW), r("api", "aaa", dt.date(2024, 1, 3), 6.0, NOW)]
    out = staging.stage_and_upsert(old, raw(spark, rows), dim)
    got = {(x["instrument_id"], x["trade_date"]): x["close"] for x in out.collect()}
    assert got == {(1, dt.date(2024, 1, 1)): 1.0, (1, dt.date(2024, 1, 2)): None,
                   (3, dt.date(2024, 1, 2)): 1.0, (2, dt.date(2024, 1, 3)): 5.0}
    two_step = staging.upsert_staged_bars(old, staging.stage_bars(raw(spark, rows), dim))
    assert sorted(map(tuple, two_step.collect()), key=str) == sorted(map(tuple, out.collect()), key=str)


def test_number_rows_is_dense_and_ordered_across_partitions(spark):
    df = spark.range(0, 5000).selectExpr("concat('T', lpad(cast((id * 7919) % 5000 as string), 5, '0')) as ticker")
    df = df.repartition(13)
    got = sorted((x["ticker"], x["n"]) for x in number_rows(df, ["ticker"], "n", 101).collect())
    assert [n for _, n in got] == list(range(101, 5101))

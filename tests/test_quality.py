import datetime as dt

import pytest
from pyspark.sql import functions as F

from barmart import schemas as S
from barmart.operators import metrics, quality, staging

TS = dt.datetime(2024, 1, 10)
LATER = dt.datetime(2024, 1, 11)

# made-up dirty raw rows (the alt row is ingested later; the last ticker is two spaces).
F4 = [
    ("main", "BAD", dt.date(2024, 1, 2), 10.0, 12.0, 9.0, 11.0, 100, TS),
    ("alt", "BAD", dt.date(2024, 1, 2), 10.0, 12.0, 9.0, 12.0, 150, LATER),
    ("main", "BAD", dt.date(2024, 1, 3), 10.0, 8.0, 9.0, 10.0, 0, TS),
    ("main", "BAD", dt.date(2024, 1, 4), 13.0, 12.0, None, 11.0, None, TS),
    ("main", "BAD", dt.date(2024, 1, 5), None, None, 9.0, None, -5, TS),
    ("main", "  ", dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1, TS),
]


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(F4, S.RAW_BARS_SCHEMA)


@pytest.fixture()
def staged_f4(spark, raw):
    dim = staging.upsert_instruments(spark.createDataFrame([], S.INSTRUMENTS_SCHEMA),
                                     staging.extract_instruments(raw), TS)
    return staging.stage_bars(raw, dim), dim


def test_raw_checks(raw):
    assert [tuple(r) for r in quality.raw_duplicates(raw).collect()] == [("BAD", dt.date(2024, 1, 2), 2)]
    assert tuple(quality.raw_null_counts(raw).first()) == (1, 1, 1, 1, 1)
    assert tuple(quality.raw_anomalies(raw).first()) == (1, 2)
    cov = [tuple(r) for r in quality.raw_coverage(raw).collect()]
    assert cov == [("  ", dt.date(2024, 1, 2), dt.date(2024, 1, 2), 1), ("BAD", dt.date(2024, 1, 2), dt.date(2024, 1, 5), 5)]


def test_staging_of_dirty_rows(staged_f4):
    bars, dim = staged_f4
    assert [r["ticker"] for r in dim.collect()] == ["BAD"]
    rows = {r["trade_date"]: r for r in bars.collect()}
    assert len(rows) == 4 and rows[dt.date(2024, 1, 2)]["close"] == 12.0


def test_staged_checks(staged_f4):
    bars, dim = staged_f4
    assert tuple(quality.staged_null_counts(bars, dim).first()) == ("BAD", 1, 1, 1, 1, 1)
    assert tuple(quality.staged_anomalies(bars, dim).first()) == ("BAD", 1, 2, 1, 2)
    assert quality.staged_duplicates(bars, dim).count() == 0
    assert tuple(quality.staged_coverage(bars, dim).first()) == ("BAD", dt.date(2024, 1, 2), dt.date(2024, 1, 5), 4)
    assert [r["ticker"] for r in quality.list_instruments(dim).collect()] == ["BAD"]


def test_empty_tables(spark):
    raw = spark.createDataFrame([], S.RAW_BARS_SCHEMA)
    assert tuple(quality.raw_null_counts(raw).first()) == (None,) * 5
    assert tuple(quality.raw_anomalies(raw).first()) == (None, None)
    m = metrics.market_metrics(spark.createDataFrame([], S.STAGED_BARS_SCHEMA))
    md = metrics.market_data(spark.createDataFrame([], S.STAGED_BARS_SCHEMA))
    assert tuple(quality.mart_date_range(m).first()) == (None, None)
    assert tuple(quality.mart_row_counts(md, m).first()) == (0, 0)
    assert quality.raw_coverage(raw).count() == 0 and quality.preview_metrics(m).count() == 0


def test_constraint_checks(spark, raw):
    nn = {r["column_name"]: r["null_rows"] for r in quality.not_null_violations(raw, ["ticker", "close"]).collect()}
    assert nn == {"close": 1}
    kv = [tuple(r) for r in quality.key_violations(raw, ["ticker", "trade_date"]).collect()]
    assert kv == [("BAD", dt.date(2024, 1, 2), 2)]
    assert quality.key_violations(raw, ["source", "ticker", "trade_date"]).count() == 0
    bars = spark.createDataFrame([(1, dt.date(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1),
                                  (2, dt.date(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1)], S.STAGED_BARS_SCHEMA)
    dim = spark.createDataFrame([(1, "A", "X", "Y", TS)], S.INSTRUMENTS_SCHEMA)
    assert [r["instrument_id"] for r in quality.orphan_rows(bars, dim).collect()] == [2]
    with pytest.raises(quality.QualityError):
        quality.require_empty(quality.orphan_rows(bars, dim), "fk")


def test_null_keys_group_together(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "k string, v int")
    assert [tuple(r) for r in quality.key_violations(df, ["k"]).collect()] == [(None, 2)]


def test_previews_sort_by_key(spark):
    bars = spark.createDataFrame([(2, dt.date(2024, 1, 1), 1.0, 1.0, 1.0, 5.0, 1),
                                  (1, dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 4.0, 1),
                                  (1, dt.date(2024, 1, 1), 1.0, 1.0, 1.0, 3.0, 1)], S.STAGED_BARS_SCHEMA)
    rows = quality.preview_market_data(metrics.market_data(bars), n=2).collect()
    assert [tuple(r) for r in rows] == [(dt.date(2024, 1, 1), 3.0, None), (dt.date(2024, 1, 2), 4.0, 3.0)]


def test_raw_source_conflicts(raw):
    got = [tuple(r) for r in quality.raw_source_conflicts(raw).collect()]
    assert got == [("BAD", dt.date(2024, 1, 2), 2, 11.0, 12.0, 100, 150)]


def test_staging_drift(spark, raw, staged_f4):
    bars, dim = staged_f4
    assert quality.staging_drift(bars, raw, dim).count() == 0
    lagging = bars.where("trade_date < '2024-01-05'").unionByName(
        spark.createDataFrame([(1, dt.date(2023, 12, 29), 1.0, 1.0, 1.0, 1.0, 1)], S.STAGED_BARS_SCHEMA))
    lagging = lagging.withColumn("close", F.when(F.col("trade_date") == dt.date(2024, 1, 2), 11.0).otherwise(F.col("close")))
    assert [tuple(r) for r in quality.staging_drift(lagging, raw, dim).collect()] == [("BAD", 1, 1, 1)]

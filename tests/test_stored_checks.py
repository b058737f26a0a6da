"""Check results that pipelines store, versions that can be removed, and plans of the reports."""

import datetime as dt
import pathlib

import pytest

from barmart import schemas as S
from barmart.operators import metrics
from barmart.operators.quality import QualityError
from barmart.plans import pipelines
from barmart.sources import Warehouse
from barmart.sources.warehouse import MissingTableError
from tests.pipeline_inputs import candles, runs

CLOCK = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
LOADER = {"load_report", "failed_runs", "raw_coverage"}
STAGING = {"list_instruments", "staged_coverage", "staged_null_counts", "staged_anomalies", "staged_duplicates", "orphan_rows"}
MARTS = {"mart_row_counts", "mart_date_range", "preview_market_data", "preview_metrics"}


def landed(spark):
    t = dt.datetime(2024, 2, 1, 9)
    log = runs(spark, [(1, "api", "aaa", None, None, t), (2, "api", " , ", None, None, t)])
    return candles(spark, [(1, "AAA", f"2024-01-{d:02d}", float(d)) for d in range(2, 9)]), log


def stored(wh):
    """Every stored check as read by a new handle."""
    snap = Warehouse(wh.spark, wh.root).snapshot()
    return {name: snap.report(name).collect() for name in snap.reports}


def test_each_pipeline_stores_the_checks_of_its_layer(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/steps")
    pipelines.init_tables(wh)
    pipelines.load_raw_bars(wh, *landed(spark))
    assert stored(wh).keys() == LOADER
    pipelines.build_staging(wh, now=CLOCK)
    assert stored(wh).keys() == LOADER | STAGING
    pipelines.build_marts(wh)
    found = stored(wh)
    assert found.keys() == LOADER | STAGING | MARTS
    assert [r.run_id for r in found["failed_runs"]] == [2]
    assert [tuple(r) for r in found["mart_row_counts"]] == [(7, 7)]


@pytest.mark.parametrize("pipeline", [pipelines.full_rebuild, pipelines.incremental_load])
def test_whole_loads_store_all_checks_as_computed(spark, scratch, pipeline):
    wh = Warehouse(spark, f"{scratch}/whole")
    pipeline(wh, *landed(spark), now=CLOCK)
    found, snap = stored(wh), wh.snapshot()
    assert found.keys() == LOADER | STAGING | MARTS
    again = pipelines.staging_checks(snap.read(S.STG_BARS_DAILY), snap.read(S.STG_INSTRUMENTS)) | pipelines.mart_checks(
        snap.read(S.MART_MARKET_DATA), snap.read(S.MART_MARKET_METRICS))
    for name, df in again.items():
        assert found[name] == df.collect(), name


def test_only_unused_versions_of_this_handle_are_removed(spark, scratch):
    root = f"{scratch}/old"
    first = Warehouse(spark, root)
    pipelines.full_rebuild(first, *landed(spark), now=CLOCK)
    before = first.snapshot()
    second = Warehouse(spark, root)
    pipelines.build_marts(second)
    assert second.remove_unused() == []  # the replaced marts were written by another handle
    assert before.read(S.MART_MARKET_METRICS).count() == 7
    pipelines.build_marts(second)
    assert second.remove_unused(keep=2) == []
    assert {p.split("/")[0] for p in second.remove_unused()} == {S.MART_MARKET_DATA, S.MART_MARKET_METRICS}
    assert second.read(S.MART_MARKET_METRICS).count() == 7
    with pytest.raises(ValueError):
        second.remove_unused(keep=0)


def test_dropping_deletes_own_files_and_keeps_adopted_ones(spark, scratch):
    bars = spark.createDataFrame([(1, dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 5)], S.STAGED_BARS_SCHEMA)
    bars.write.parquet(f"{scratch}/bars")
    wh = Warehouse(spark, f"{scratch}/drop")
    pipelines.adopt_tables(wh, {S.STG_BARS_DAILY: f"{scratch}/bars"})
    pipelines.build_marts(wh)
    marts = wh.snapshot()
    pipelines.drop_tables(wh)
    assert spark.read.parquet(f"{scratch}/bars").count() == 1
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        marts.read(S.MART_MARKET_METRICS).count()
    with pytest.raises(MissingTableError):
        pipelines.adopt_tables(wh, {S.STG_BARS_DAILY: f"{scratch}/missing"})


def test_reports_over_the_stored_mart_compute_no_metrics_again(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/reports")
    pipelines.full_rebuild(wh, *landed(spark), now=CLOCK)
    snap = wh.snapshot()
    named = pipelines.run_reports(snap.read(S.MART_MARKET_METRICS), snap.read(S.STG_INSTRUMENTS))
    plan = pipelines.union_reports(named)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan


@pytest.mark.parametrize("bad", [[(1, dt.date(2024, 1, 2), 1.0), (1, dt.date(2024, 1, 2), 2.0)], [(None, dt.date(2024, 1, 2), 1.0)]])
def test_marts_refuse_adopted_staging_with_repeated_or_missing_keys(spark, scratch, bad):
    """The rows are made up to break the key or a required column."""
    wh = Warehouse(spark, f"{scratch}/bad")
    spark.createDataFrame([(i, d, c, c, c, c, 5) for i, d, c in bad], "instrument_id long, trade_date date, open double, high double, low double, close double, volume long").write.parquet(f"{scratch}/bars")
    pipelines.adopt_tables(wh, {S.STG_BARS_DAILY: f"{scratch}/bars"})
    with pytest.raises(QualityError):
        pipelines.build_marts(wh)
    data = metrics.market_data(spark.read.parquet(f"{scratch}/bars"))
    with pytest.raises(QualityError):
        pipelines.replace_marts(wh, data, metrics.market_metrics(data))
    assert not wh.exists(S.MART_MARKET_METRICS)


def test_mart_build_reports_orphans_of_adopted_staging(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/orphans")
    spark.createDataFrame([(7, dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 5)], S.STAGED_BARS_SCHEMA).write.parquet(f"{scratch}/bars")
    pipelines.adopt_tables(wh, {S.STG_BARS_DAILY: f"{scratch}/bars"})
    pipelines.build_marts(wh)
    assert [r.instrument_id for r in stored(wh)["orphan_rows"]] == [7]


def test_a_late_load_reads_no_older_periods_and_keeps_all_checks(spark, scratch):
    """Older periods are damaged on purpose: a load of recent dates must not open them."""
    wh = Warehouse(spark, f"{scratch}/late")
    first = [(1, "AAA", f"{y}-{m:02d}-{d:02d}", float(y - 2000 + d)) for y in (2019, 2020, 2021, 2022) for m in range(1, 7) for d in range(2, 14)]
    log = [(1, "api", "aaa,bbb", None, None, dt.datetime(2022, 8, 1)), (2, "api", "aaa,bbb", None, None, dt.datetime(2024, 2, 1))]
    pipelines.full_rebuild(wh, candles(spark, first), runs(spark, log[:1]), now=CLOCK)
    late = [(2, "AAA", "2022-06-13", 99.0), (2, "AAA", "2022-06-20", 3.0), (2, "BBB", "2022-06-20", 1.0)]
    old = wh.snapshot().tables[S.STG_BARS_DAILY]["partitions"]["2019"]
    folder = pathlib.Path(f"{scratch}/late/{old}")
    for part in folder.glob("*.parquet"):
        part.write_bytes(b"damaged for this test")
        (part.parent / f".{part.name}.crc").unlink(missing_ok=True)
    tx = wh.begin()
    before = pipelines.fingerprint(tx.tables[S.STG_BARS_DAILY])
    load = pipelines.load_raw_step(tx, candles(spark, late), runs(spark, log[1:]))
    stage = pipelines.staging_step(tx, now=CLOCK, raw_before=tx.meta[pipelines.STAGING_FROM_RAW], changed_raw=load.checks["_written_pairs"], raw_written=load.written)
    pipelines.marts_step(tx, staging_before=before, changed=stage.checks["_restaged_keys"])
    assert load.written == stage.written == ["2022"]
    want = metrics.market_metrics(spark.createDataFrame(
        [(1, dt.date.fromisoformat(d), c, 10) for _, t, d, c in [*first[:-1], *late] if t == "AAA"], "instrument_id long, trade_date date, close double, volume long"))
    cols = [c for c in want.columns if "volume" not in c]
    rows = lambda df: sorted(map(tuple, df.where("instrument_id = 1").select(*cols).collect()), key=lambda r: r[1])
    assert rows(tx.read(S.MART_MARKET_METRICS)) == rows(want)
    spans = {r.ticker: (r.min_date, r.max_date, r.total_rows) for r in stage.checks["staged_coverage"].collect()}
    assert spans == {"AAA": (dt.date(2019, 1, 2), dt.date(2022, 6, 20), len(first) + 1), "BBB": (dt.date(2022, 6, 20), dt.date(2022, 6, 20), 1)}

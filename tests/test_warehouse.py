import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barmart import schemas as S
from barmart.operators import metrics
from barmart.plans import pipelines
from barmart.sources import Warehouse
from tests.pipeline_inputs import candles, runs


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_init_creates_missing_tables_and_keeps_data(spark, scratch):
    wh = Warehouse(spark, scratch)
    counts = {r[0]: r[1] for r in pipelines.init_tables(wh).collect()}
    assert counts == {n: 0 for n in S.WAREHOUSE_TABLES}
    tx = wh.begin()
    tx.write(S.STG_INSTRUMENTS, spark.createDataFrame([(1, "A", "X", "RUB", dt.datetime(2024, 1, 1))], S.INSTRUMENTS_SCHEMA))
    tx.commit()
    seq = wh.snapshot().seq
    counts = {r[0]: r[1] for r in pipelines.init_tables(wh).collect()}
    assert counts[S.STG_INSTRUMENTS] == 1 and wh.snapshot().seq == seq


def test_drop_tables_touches_nothing_else(spark, scratch):
    wh = Warehouse(spark, scratch)
    pipelines.init_tables(wh)
    os.makedirs(os.path.join(scratch, "other_table"))
    out = {r[0]: (r[1], r[2]) for r in pipelines.drop_tables(wh).collect()}
    assert out == {n: (True, False) for n in S.WAREHOUSE_TABLES}
    assert os.path.isdir(os.path.join(scratch, "other_table"))
    assert not any(wh.exists(n) for n in S.WAREHOUSE_TABLES)
    again = {r[0]: (r[1], r[2]) for r in pipelines.drop_tables(wh).collect()}
    assert again == {n: (False, False) for n in S.WAREHOUSE_TABLES}


def test_failed_mart_replace_leaves_previous_marts_readable(spark, scratch):
    wh = Warehouse(spark, scratch)
    bars = spark.createDataFrame([(1, dt.date(2024, 1, d), 1.0, 1.0, 1.0, float(d), 1) for d in range(1, 6)],
                                 S.STAGED_BARS_SCHEMA)
    data = metrics.market_data(bars)
    pipelines.replace_marts(wh, data, metrics.market_metrics(data))
    before = wh.snapshot()
    old = rows(wh.read(S.MART_MARKET_METRICS))
    broken = metrics.market_metrics(data).withColumn(
        "close", F.when(F.col("close") > 3, F.raise_error(F.lit("disk gone")).cast("double")).otherwise(F.col("close")))
    with pytest.raises(Exception):
        pipelines.replace_marts(wh, metrics.market_data(bars.withColumn("close", F.col("close") * 2)), broken)
    assert wh.snapshot().tables == before.tables
    assert rows(wh.read(S.MART_MARKET_METRICS)) == old


T = dt.datetime(2024, 2, 1, 10)


def _f5_loads(spark):
    # made-up loads for stable ids and upserts.
    load1 = (runs(spark, [(1, "api", "MMM", None, None, T)]),
             candles(spark, [(1, "MMM", "2024-01-02", 10.0), (1, "MMM", "2024-01-03", 11.0)]))
    later = dt.datetime(2024, 2, 1, 12, 30)
    load2_c = [(2, "MMM", "2024-01-03", None), (2, "MMM", "2024-01-04", 12.0), (2, "MMM", "2024-01-04", 13.0, 100, later),
               (2, "AAA", "2024-01-02", 5.0)]
    load2 = (runs(spark, [(2, "api", "MMM,AAA", None, None, T + dt.timedelta(days=1))]), candles(spark, load2_c))
    load3 = (runs(spark, [(3, "api", "MMM,AAA", None, None, T + dt.timedelta(days=2))]),
             candles(spark, [(3,) + c[1:] for c in load2_c]))
    load4 = (runs(spark, [(4, "api", "MMM", None, None, T + dt.timedelta(days=3))]),
             candles(spark, [(4, "MMM", "2024-01-01", 20.0)]))
    return load1, load2, load3, load4


def test_f5_upserts_and_stable_ids(spark, scratch):
    wh = Warehouse(spark, scratch)
    now = dt.datetime(2024, 6, 1)
    (r1, c1), (r2, c2), (r3, c3), (r4, c4) = _f5_loads(spark)
    pipelines.incremental_load(wh, c1, r1, now=now)
    dim = {r["ticker"]: r["instrument_id"] for r in wh.read(S.STG_INSTRUMENTS).collect()}
    assert dim == {"MMM": 1}
    pipelines.incremental_load(wh, c2, r2, now=now)
    dim = {r["ticker"]: r["instrument_id"] for r in wh.read(S.STG_INSTRUMENTS).collect()}
    assert dim == {"MMM": 1, "AAA": 2}
    closes = [r["close"] for r in wh.read(S.STG_BARS_DAILY).where("instrument_id = 1").orderBy("trade_date").collect()]
    assert closes == [10.0, None, 13.0]
    raw_before = {(r["ticker"], r["trade_date"]): r for r in wh.read(S.RAW_BARS_DAILY).collect()}
    pipelines.incremental_load(wh, c3, r3, now=now)
    raw_after = {(r["ticker"], r["trade_date"]): r for r in wh.read(S.RAW_BARS_DAILY).collect()}
    changed = {k for k in raw_after if raw_after[k]["ingested_at"] != raw_before[k]["ingested_at"]}
    assert changed == {("MMM", dt.date(2024, 1, 3)), ("MMM", dt.date(2024, 1, 4)), ("AAA", dt.date(2024, 1, 2))}
    assert all(tuple(raw_after[k])[:8] == tuple(raw_before[k])[:8] for k in raw_after)
    cum = lambda: {r["trade_date"]: r["cumulative_return"]
                   for r in wh.read(S.MART_MARKET_METRICS).where("instrument_id = 1").collect()}
    assert cum()[dt.date(2024, 1, 4)] == pytest.approx(0.3)
    pipelines.incremental_load(wh, c4, r4, now=now)
    assert cum()[dt.date(2024, 1, 4)] == pytest.approx(-0.35)


def test_incremental_equals_full_rebuild_and_is_idempotent(spark, scratch):
    loads = _f5_loads(spark)
    all_runs = loads[0][0].unionByName(loads[1][0]).unionByName(loads[3][0])
    all_candles = loads[0][1].unionByName(loads[1][1]).unionByName(loads[3][1])
    inc = Warehouse(spark, scratch + "/inc")
    a = rows(pipelines.incremental_load(inc, all_candles, all_runs).table)
    b = rows(pipelines.incremental_load(inc, all_candles, all_runs).table)
    full = Warehouse(spark, scratch + "/full")
    c = rows(pipelines.full_rebuild(full, all_candles, all_runs).table)
    assert a == b == c


def test_stopped_rebuild_keeps_the_previous_warehouse(spark, scratch):
    (r1, c1), (r2, c2), _, _ = _f5_loads(spark)
    wh = Warehouse(spark, scratch)
    pipelines.full_rebuild(wh, c1, r1)
    before = wh.snapshot()
    old = rows(wh.read(S.MART_MARKET_METRICS))
    all_runs, all_candles = r1.unionByName(r2), c1.unionByName(c2)
    for stop_at in S.WAREHOUSE_TABLES:
        def stop(name, stop_at=stop_at):
            if name == stop_at:
                raise KeyboardInterrupt(name)
        with pytest.raises(KeyboardInterrupt):
            pipelines.full_rebuild(wh, all_candles, all_runs, on_write=stop)
        assert wh.snapshot().tables == before.tables
        assert rows(wh.read(S.MART_MARKET_METRICS)) == old
    rerun = rows(pipelines.full_rebuild(wh, all_candles, all_runs).table)
    fresh = rows(pipelines.full_rebuild(Warehouse(spark, scratch + "/fresh"), all_candles, all_runs).table)
    assert rerun == fresh


def test_empty_fetch_writes_no_raw_rows(spark, scratch):
    wh = Warehouse(spark, scratch)
    lr = runs(spark, [(1, "api", " , ", None, None, T)])
    res = pipelines.full_rebuild(wh, candles(spark, [(1, "AAA", "2024-01-02", 1.0)]), lr)
    assert res.table.count() == 0 and wh.read(S.RAW_BARS_DAILY).count() == 0
    assert [r["run_id"] for r in res.checks["failed_runs"].collect()] == [1]


def test_a_load_rewrites_only_the_years_it_touches(spark, scratch):
    wh = Warehouse(spark, scratch)
    lr1 = runs(spark, [(1, "api", "AAA", None, None, T)])
    c1 = candles(spark, [(1, "AAA", "2022-03-01", 1.0), (1, "AAA", "2023-03-01", 2.0), (1, "AAA", "2024-01-02", 3.0)])
    pipelines.full_rebuild(wh, c1, lr1)
    before = wh.snapshot().tables[S.RAW_BARS_DAILY]["partitions"]
    assert sorted(before) == ["2022", "2023", "2024"]
    lr2 = runs(spark, [(2, "api", "AAA", None, None, T + dt.timedelta(days=1))])
    pipelines.incremental_load(wh, candles(spark, [(2, "AAA", "2024-01-03", 4.0)]), lr2)
    after = wh.snapshot().tables[S.RAW_BARS_DAILY]["partitions"]
    assert after["2022"] == before["2022"] and after["2023"] == before["2023"] and after["2024"] != before["2024"]
    closes = sorted(r["close"] for r in wh.read(S.RAW_BARS_DAILY).collect())
    assert closes == [1.0, 2.0, 3.0, 4.0]
    assert sorted(r["close"] for r in wh.read(S.RAW_BARS_DAILY, ["2024"]).collect()) == [3.0, 4.0]


@pytest.mark.parametrize("period", ["year", "month"])
def test_in_order_incremental_loads_equal_a_full_rebuild(spark, scratch, data_dir, period):
    from pyspark.sql import Window

    from barmart.sources import read_candles, read_table

    d = f"{data_dir}/sf0.001"
    lr = read_table(spark, d, "load_runs")
    c = read_candles(spark, f"{d}/candles.parquet")
    ranked = lr.withColumn("_g", F.ntile(3).over(Window.orderBy("started_at", "run_id")))
    wh = Warehouse(spark, f"{scratch}/inc", period=period)
    for g in (1, 2, 3):
        part = ranked.where(F.col("_g") == g).drop("_g")
        pipelines.incremental_load(wh, c.join(part.select("run_id"), "run_id", "left_semi"), part)
    assert wh.snapshot().meta[pipelines.MARTS_FROM_STAGING]
    full = Warehouse(spark, f"{scratch}/full")
    pipelines.full_rebuild(full, c, lr)

    def by_ticker(w):
        m = w.read(S.MART_MARKET_METRICS).join(w.read(S.STG_INSTRUMENTS).select("instrument_id", "ticker"), "instrument_id")
        return rows(m.drop("instrument_id"))

    assert by_ticker(wh) == by_ticker(full)
    md = lambda w: rows(w.read(S.MART_MARKET_DATA).join(w.read(S.STG_INSTRUMENTS), "instrument_id").select(
        "ticker", "trade_date", "open", "close", "volume", "prev_close"))
    assert md(wh) == md(full)


def test_a_recent_load_keeps_older_years_of_staging_and_marts(spark, scratch):
    wh = Warehouse(spark, scratch)
    assert wh.period == "year"
    lr1 = runs(spark, [(1, "api", "AAA,BBB", None, "2024-12-31", T)])
    days = [f"{y}-0{m}-1{d}" for y in (2022, 2023, 2024) for m in (3, 6) for d in range(5)]
    c1 = candles(spark, [(1, t, day, float(i + 1) * (2 if t == "BBB" else 1)) for t in ("AAA", "BBB")
                         for i, day in enumerate(days)])
    pipelines.full_rebuild(wh, c1, lr1)
    tables = lambda: {n: wh.snapshot().tables[n]["partitions"] for n in (S.STG_BARS_DAILY, S.MART_MARKET_METRICS,
                                                                          S.MART_MARKET_DATA)}
    before = tables()
    lr2 = runs(spark, [(2, "api", "AAA", None, "2024-12-31", T + dt.timedelta(days=1))])
    c2 = candles(spark, [(2, "AAA", "2024-07-01", 99.0), (2, "AAA", "2024-06-12", 7.0)])
    pipelines.incremental_load(wh, c2, lr2)
    after = tables()
    for name in before:
        assert after[name]["2022"] == before[name]["2022"] and after[name]["2023"] == before[name]["2023"], name
        assert after[name]["2024"] != before[name]["2024"], name
    fresh = Warehouse(spark, scratch + "/fresh")
    pipelines.full_rebuild(fresh, c1.unionByName(c2), lr1.unionByName(lr2))
    for name in (S.MART_MARKET_METRICS, S.MART_MARKET_DATA, S.STG_BARS_DAILY):
        assert rows(wh.read(name)) == rows(fresh.read(name)), name


def test_month_periods_rewrite_only_touched_months(spark, scratch):
    wh = Warehouse(spark, scratch, period="month")
    lr1 = runs(spark, [(1, "api", "AAA", None, "2024-12-31", T)])
    c1 = candles(spark, [(1, "AAA", d, float(i + 1)) for i, d in enumerate(
        ["2024-01-10", "2024-01-11", "2024-02-12", "2024-03-13"])])
    pipelines.full_rebuild(wh, c1, lr1)
    before = wh.snapshot().tables[S.MART_MARKET_METRICS]["partitions"]
    assert sorted(before) == ["2024-01", "2024-02", "2024-03"]
    lr2 = runs(spark, [(2, "api", "AAA", None, "2024-12-31", T + dt.timedelta(days=1))])
    c2 = candles(spark, [(2, "AAA", "2024-03-14", 9.0)])
    pipelines.incremental_load(wh, c2, lr2)
    after = wh.snapshot().tables[S.MART_MARKET_METRICS]["partitions"]
    assert after["2024-01"] == before["2024-01"] and after["2024-03"] != before["2024-03"]
    fresh = Warehouse(spark, scratch + "/fresh")
    pipelines.full_rebuild(fresh, c1.unionByName(c2), lr1.unionByName(lr2))
    assert rows(wh.read(S.MART_MARKET_METRICS)) == rows(fresh.read(S.MART_MARKET_METRICS))


@pytest.mark.parametrize("seed,period,recent", [(1, "year", False), (2, "month", False), (3, "year", True)])
def test_random_load_sequences_equal_a_full_rebuild(spark, scratch, seed, period, recent):
    import random

    rnd = random.Random(seed)
    days = [dt.date(2022, 1, 3) + dt.timedelta(days=7 * i + rnd.randrange(5)) for i in range(120)]
    loads = []
    for k in range(1, 5):
        if k == 1:
            picked = days[:100] if recent else days[40:90]
        else:
            # Recent loads append and correct bars of the last weeks only.
            picked = rnd.sample(days[95:], 12) if recent else rnd.sample(days, 25)
        rows_k = []
        for d in picked:
            ticker = rnd.choice(["AAA", "BBB", "CCC"])
            close = rnd.choice([float("nan"), 0.0, 10.0 + rnd.random(), 20.0 + rnd.random(), 30.0])
            rows_k.append((k, ticker, d.isoformat(), close, rnd.choice([None, 0, 10, 500])))
        loads.append((runs(spark, [(k, "api", "aaa, bbb,ccc", None, "2025-12-31", T + dt.timedelta(days=k))]),
                       candles(spark, rows_k)))
    wh = Warehouse(spark, f"{scratch}/inc", period=period)
    for lr, c in loads:
        pipelines.incremental_load(wh, c, lr)
    all_runs, all_candles = loads[0]
    for lr, c in loads[1:]:
        all_runs, all_candles = all_runs.unionByName(lr), all_candles.unionByName(c)
    full = Warehouse(spark, f"{scratch}/full")
    pipelines.full_rebuild(full, all_candles, all_runs)

    def by_ticker(w, name):
        t = w.read(name).join(w.read(S.STG_INSTRUMENTS).select("instrument_id", "ticker"), "instrument_id")
        return rows(t.drop("instrument_id"))

    for name in (S.STG_BARS_DAILY, S.MART_MARKET_DATA, S.MART_MARKET_METRICS):
        assert by_ticker(wh, name) == by_ticker(full, name), name
    if recent:
        # Older years kept their folders from earlier versions: the mart spans several versions.
        parts = wh.snapshot().tables[S.MART_MARKET_METRICS]["partitions"].values()
        assert len({p.split("/")[1] for p in parts}) > 1

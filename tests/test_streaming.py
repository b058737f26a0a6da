"""Streaming jobs over files this test lands itself, in an order unrelated to time."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart import schemas as S
from barmart.operators import ingest, metrics
from barmart.plans import pipelines
from barmart.sources import Warehouse
from barmart.streaming import MetricsStreamUpdater, start_candle_stream, start_metrics_stream
from barmart.streaming.ingest import last_stream_writes, later_writes, stream_warehouse
from barmart.streaming.metrics import stream_schemas as metrics_schemas
from tests.fixtures import F1, F3, staged
from tests.pipeline_inputs import candles, runs


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_streaming_metrics_equal_the_batch_mart_with_late_bars(spark, scratch):
    bars = staged(spark, F1 + F3)
    # Land the latest dates first, then the earliest bars (a backfill), then the middle.
    parts = [bars.where("trade_date >= '2024-02-10'"), bars.where("trade_date < '2024-01-10'"),
             bars.where("trade_date >= '2024-01-10' and trade_date < '2024-02-10'")]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{scratch}/landing/part-{i}")
    wh = Warehouse(spark, f"{scratch}/wh", metrics_schemas())
    q = start_metrics_stream(spark, f"{scratch}/landing/*", wh, f"{scratch}/ckpt", query_name="m_late",
                             max_files_per_trigger=1)
    q.awaitTermination()
    got = wh.read(S.MART_MARKET_METRICS)
    assert rows(got) == rows(metrics.market_metrics(bars))
    # A restart finds nothing new and changes nothing.
    seq = wh.snapshot().seq
    start_metrics_stream(spark, f"{scratch}/landing/*", wh, f"{scratch}/ckpt", query_name="m_late").awaitTermination()
    assert wh.snapshot().seq == seq


def test_streaming_ingest_lets_run_order_decide(spark, scratch):
    t = dt.datetime(2024, 2, 1, 9)
    lr = runs(spark, [(1, "api", "AAA", None, None, t), (2, "api", "AAA,BBB", None, None, t + dt.timedelta(days=1))])
    newer = candles(spark, [(2, "AAA", "2024-01-02", 20.0), (2, "BBB", "2024-01-02", 7.0)])
    older = candles(spark, [(1, "AAA", "2024-01-02", 10.0), (1, "AAA", "2024-01-03", 11.0)])
    # The newer run lands first; the older run landing later must not overwrite it.
    newer.coalesce(1).write.parquet(f"{scratch}/landing/a")
    older.coalesce(1).write.parquet(f"{scratch}/landing/b")
    wh = stream_warehouse(spark, f"{scratch}/wh")
    q = start_candle_stream(spark, f"{scratch}/landing/*", wh, lr, f"{scratch}/ckpt", query_name="i_order",
                            max_files_per_trigger=1)
    q.awaitTermination()
    closes = {(r["ticker"], str(r["trade_date"])): r["close"] for r in wh.read(S.RAW_BARS_DAILY).collect()}
    assert closes == {("AAA", "2024-01-02"): 20.0, ("AAA", "2024-01-03"): 11.0, ("BBB", "2024-01-02"): 7.0}
    once = pipelines.incremental_load(Warehouse(spark, f"{scratch}/once"), newer.unionByName(older), lr).table
    assert rows(wh.read(S.MART_MARKET_METRICS)) == rows(once)


def test_streaming_metrics_append_path_is_exact(spark, scratch):
    from tests.fixtures import F2

    bars = staged(spark, F1 + F2 + F3)
    cuts = ["2024-01-03", "2024-01-20", "2024-02-15"]
    bounds = [None, *cuts, None]
    for i in range(4):
        lo, hi = bounds[i], bounds[i + 1]
        cond = " and ".join(c for c in [f"trade_date >= '{lo}'" if lo else "", f"trade_date < '{hi}'" if hi else ""] if c)
        bars.where(cond).coalesce(1).write.parquet(f"{scratch}/landing/part-{i}")
    wh = Warehouse(spark, f"{scratch}/wh", metrics_schemas())
    q = start_metrics_stream(spark, f"{scratch}/landing/*", wh, f"{scratch}/ckpt", query_name="m_append",
                             max_files_per_trigger=1)
    q.awaitTermination()
    assert wh.snapshot().meta["stream:m_append"] == 3
    assert rows(wh.read(S.MART_MARKET_METRICS)) == rows(metrics.market_metrics(bars))
    state = {r["instrument_id"]: r for r in wh.read("stream_state").collect()}
    assert state[20]["context_from"] == dt.date(2024, 1, 12) and state[20]["peak"] == 160.0


def test_streaming_metrics_rewrite_only_changed_periods(spark, scratch):
    bars = staged(spark, F1 + F3)
    # The last part is late: it precedes the bars of the second.
    parts = [bars.where("trade_date < '2024-02-10'"), bars.where("trade_date >= '2024-02-20'"),
             bars.where("trade_date >= '2024-02-10' and trade_date < '2024-02-20'")]
    wh = Warehouse(spark, f"{scratch}/wh", metrics_schemas(), period="month")
    update = MetricsStreamUpdater(wh, "m_periods")
    kept = None
    for i, part in enumerate(parts):
        update(part, i)
        stored = wh.snapshot().tables
        earlier = {t: {p: f for p, f in stored[t]["partitions"].items() if p < "2024-02"} for t in ("stream_bars", S.MART_MARKET_METRICS)}
        assert all(earlier.values()) and earlier == (kept or earlier)
        kept = earlier
        seen = reduce(DataFrame.unionByName, parts[: i + 1])
        assert rows(wh.read(S.MART_MARKET_METRICS)) == rows(metrics.market_metrics(seen))


def test_streaming_ingest_resumes_after_a_restart(spark, scratch):
    t = dt.datetime(2024, 2, 1, 9)
    lr = runs(spark, [(1, "api", "AAA", None, None, t), (2, "api", "AAA", None, None, t + dt.timedelta(days=1)),
                      (3, "api", "AAA", None, None, t + dt.timedelta(days=2))])
    first = candles(spark, [(1, "AAA", f"2024-01-{d:02d}", float(d)) for d in range(2, 12)])
    second = candles(spark, [(3, "AAA", "2024-01-05", 50.0), (2, "AAA", "2024-01-12", 12.0)])
    first.coalesce(1).write.parquet(f"{scratch}/landing/a")
    wh = stream_warehouse(spark, f"{scratch}/wh")
    start_candle_stream(spark, f"{scratch}/landing/*", wh, lr, f"{scratch}/ckpt", query_name="i_restart").awaitTermination()
    assert wh.snapshot().meta["stream:i_restart"] == 0
    second.coalesce(1).write.parquet(f"{scratch}/landing/b")
    start_candle_stream(spark, f"{scratch}/landing/*", wh, lr, f"{scratch}/ckpt", query_name="i_restart").awaitTermination()
    assert wh.snapshot().meta["stream:i_restart"] == 1
    once = pipelines.incremental_load(Warehouse(spark, f"{scratch}/once"), first.unionByName(second), lr).table
    assert rows(wh.read(S.MART_MARKET_METRICS)) == rows(once)


def test_candles_wait_for_their_run_and_a_new_checkpoint_misses_nothing(spark, scratch):
    t = dt.datetime(2024, 2, 1, 9)
    logged = [(1, "api", "AAA", None, None, t)]
    first = candles(spark, [(1, "AAA", "2024-01-02", 10.0), (2, "BBB", "2024-01-02", 7.0)])
    first.write.parquet(f"{scratch}/landing/a")
    wh = stream_warehouse(spark, f"{scratch}/wh")

    def start(checkpoint):
        q = start_candle_stream(spark, f"{scratch}/landing/*", wh, lambda: runs(spark, logged), f"{scratch}/{checkpoint}", query_name="i_wait")
        q.awaitTermination()
        return sorted((r["ticker"], str(r["trade_date"]), r["close"]) for r in wh.read(S.RAW_BARS_DAILY).collect())

    assert start("one") == [("AAA", "2024-01-02", 10.0)]
    # The second run is logged after its candles have landed.
    logged.append((2, "api", "BBB", None, None, t))
    candles(spark, [(1, "AAA", "2024-01-03", 11.0)]).write.parquet(f"{scratch}/landing/b")
    everything = [("AAA", "2024-01-02", 10.0), ("AAA", "2024-01-03", 11.0), ("BBB", "2024-01-02", 7.0)]
    assert start("one") == everything
    # A new checkpoint numbers its batches from 0 again.
    candles(spark, [(2, "BBB", "2024-01-04", 8.0)]).write.parquet(f"{scratch}/landing/c")
    assert start("two") == sorted([*everything, ("BBB", "2024-01-04", 8.0)])


def test_a_stream_batch_keeps_one_write_per_bar(spark):
    t = dt.datetime(2024, 2, 1, 9)
    lr = runs(spark, [(1, "api", "AAA,BBB", None, None, t), (2, "api", "AAA", None, None, t + dt.timedelta(days=1))])

    def batch(bars):
        return last_stream_writes(ingest.requested_bars(candles(spark, bars), lr))

    held = batch([(1, "AAA", "2024-01-02", 10.0), (2, "AAA", "2024-01-02", 20.0), (2, "AAA", "2024-01-02", 20.0)])
    assert [(r.run_id, r.close) for r in held.collect()] == [(2, 20.0)]
    # A late older run loses, a bar that no batch had yet is taken as it is.
    later = later_writes(held, batch([(1, "AAA", "2024-01-02", 11.0), (1, "BBB", "2024-01-02", 7.0)]))
    assert sorted((r.ticker, r.run_id, r.close) for r in later.collect()) == [("AAA", 2, 20.0), ("BBB", 1, 7.0)]

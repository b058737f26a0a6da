import datetime as dt

import pytest

from barmart import schemas as S
from barmart.__main__ import main
from barmart.sources import Warehouse
from tests.pipeline_inputs import candles, runs


def test_runner_rebuilds_and_reports(spark, scratch, capsys):
    t = dt.datetime(2024, 2, 1, 9)
    runs(spark, [(1, "api", "aaa", None, None, t)]).write.parquet(f"{scratch}/runs")
    candles(spark, [(1, "AAA", f"2024-01-{d:02d}", float(d)) for d in range(2, 9)]).write.parquet(f"{scratch}/candles")
    main(["full-rebuild", f"{scratch}/wh", f"{scratch}/candles", f"{scratch}/runs", "--rows", "2"])
    out = capsys.readouterr().out
    assert "== load_report" in out and "== _written_pairs" not in out
    assert Warehouse(spark, f"{scratch}/wh").read(S.MART_MARKET_METRICS).count() == 7
    main(["reports", f"{scratch}/wh", "--rows", "1"])
    assert "== best_returns" in capsys.readouterr().out
    main(["dashboard", f"{scratch}/wh"])
    assert Warehouse(spark, f"{scratch}/wh").read(S.DASHBOARD_FEED).count() == 7


def test_ticker_load_prints_every_row_of_its_checks(spark, scratch, capsys):
    tickers = [f"T{i:02d}" for i in range(30)]
    candles(spark, [(1, t, "2024-01-02", 1.0) for t in tickers]).write.parquet(f"{scratch}/candles")
    main(["load", f"{scratch}/wh", f"{scratch}/candles", "--tickers", ",".join(tickers[:25]), "--end", "2024-01-31"])
    capsys.readouterr()
    main(["checks", f"{scratch}/wh"])
    coverage = capsys.readouterr().out.split("== staged_coverage\n")[1].split("==")[0].splitlines()
    assert [line.split("\t")[0] for line in coverage[1:]] == tickers[:25]
    with pytest.raises(SystemExit):
        main(["load", f"{scratch}/wh", f"{scratch}/candles"])

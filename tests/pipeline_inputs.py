"""Made-up loader runs and candles for pipeline tests."""

from __future__ import annotations

import datetime as dt

from barmart import schemas as S


def runs(spark, rows):
    """rows: (run_id, source, tickers_arg, start_arg, end_arg, started_at)."""
    return spark.createDataFrame(rows, S.LOAD_RUN_SCHEMA)


def candles(spark, rows):
    """rows: (run_id, ticker, 'YYYY-MM-DD', close[, volume[, fetched_at]]); other prices equal the close."""
    out = []
    for r in rows:
        run_id, ticker, day, close = r[:4]
        volume = r[4] if len(r) > 4 else 100
        fetched = r[5] if len(r) > 5 else dt.datetime(2024, 2, 1, 12, 0, 0)
        out.append((run_id, ticker, f"{day} 00:00:00", f"{day} 23:59:59", close, close, close, close,
                    None if close is None else close * 100, volume, fetched))
    return spark.createDataFrame(out, S.CANDLE_SCHEMA)

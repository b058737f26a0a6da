SELECT run_id, ticker, begin, open, high, low, close, volume, fetched_at FROM candles

-- include: market_data
-- Frame statistics fold each frame's values oldest first, the order in which
-- a row frame is evaluated, so that sums round the same way.
returns_base AS (
    SELECT instrument_id, trade_date, close, volume,
           CASE WHEN prev_close IS NOT NULL AND prev_close <> 0 THEN (close - prev_close) / prev_close END AS ret,
           CASE WHEN prev_close IS NOT NULL AND prev_close <> 0 AND close / prev_close > 0
                THEN ln(close / prev_close) END AS log_ret,
           first_value(close) OVER (PARTITION BY instrument_id ORDER BY trade_date
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_close
    FROM market_data
),
frames AS (
    SELECT *,
           list(close) OVER w20 AS c20, list(close) OVER w50 AS c50,
           list(CAST(volume AS DOUBLE)) OVER w20 AS v20,
           list(ret) OVER w20 AS r20, list(ret) OVER w50 AS r50,
           max(close) OVER wall AS rolling_max_close
    FROM returns_base
    WINDOW w20 AS (PARTITION BY instrument_id ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
           w50 AS (PARTITION BY instrument_id ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
           wall AS (PARTITION BY instrument_id ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
stats AS (
    SELECT instrument_id, trade_date, close, volume, ret, log_ret, first_close, rolling_max_close,
           CASE WHEN len(list_filter(r20, lambda x: x IS NOT NULL)) > 0 THEN sqrt((list_reduce(list_transform(list_filter(r20, lambda x: x IS NOT NULL), lambda x: {'n': 1.0::DOUBLE, 'avg': x, 'm2': 0.0::DOUBLE}), lambda a, b: {'n': a.n + 1.0, 'avg': a.avg + (b.avg - a.avg) / (a.n + 1.0), 'm2': a.m2 + (b.avg - a.avg) * ((b.avg - a.avg) - (b.avg - a.avg) / (a.n + 1.0))}, {'n': 0.0::DOUBLE, 'avg': 0.0::DOUBLE, 'm2': 0.0::DOUBLE})).m2 / (list_reduce(list_transform(list_filter(r20, lambda x: x IS NOT NULL), lambda x: {'n': 1.0::DOUBLE, 'avg': x, 'm2': 0.0::DOUBLE}), lambda a, b: {'n': a.n + 1.0, 'avg': a.avg + (b.avg - a.avg) / (a.n + 1.0), 'm2': a.m2 + (b.avg - a.avg) * ((b.avg - a.avg) - (b.avg - a.avg) / (a.n + 1.0))}, {'n': 0.0::DOUBLE, 'avg': 0.0::DOUBLE, 'm2': 0.0::DOUBLE})).n) END AS volatility_20,
           CASE WHEN len(list_filter(r50, lambda x: x IS NOT NULL)) > 0 THEN sqrt((list_reduce(list_transform(list_filter(r50, lambda x: x IS NOT NULL), lambda x: {'n': 1.0::DOUBLE, 'avg': x, 'm2': 0.0::DOUBLE}), lambda a, b: {'n': a.n + 1.0, 'avg': a.avg + (b.avg - a.avg) / (a.n + 1.0), 'm2': a.m2 + (b.avg - a.avg) * ((b.avg - a.avg) - (b.avg - a.avg) / (a.n + 1.0))}, {'n': 0.0::DOUBLE, 'avg': 0.0::DOUBLE, 'm2': 0.0::DOUBLE})).m2 / (list_reduce(list_transform(list_filter(r50, lambda x: x IS NOT NULL), lambda x: {'n': 1.0::DOUBLE, 'avg': x, 'm2': 0.0::DOUBLE}), lambda a, b: {'n': a.n + 1.0, 'avg': a.avg + (b.avg - a.avg) / (a.n + 1.0), 'm2': a.m2 + (b.avg - a.avg) * ((b.avg - a.avg) - (b.avg - a.avg) / (a.n + 1.0))}, {'n': 0.0::DOUBLE, 'avg': 0.0::DOUBLE, 'm2': 0.0::DOUBLE})).n) END AS volatility_50,
           CASE WHEN len(list_filter(c20, lambda x: x IS NOT NULL)) > 0 THEN list_reduce(list_filter(c20, lambda x: x IS NOT NULL), lambda a, b: a + b, 0.0::DOUBLE) / len(list_filter(c20, lambda x: x IS NOT NULL)) END AS ma_20,
           CASE WHEN len(list_filter(c50, lambda x: x IS NOT NULL)) > 0 THEN list_reduce(list_filter(c50, lambda x: x IS NOT NULL), lambda a, b: a + b, 0.0::DOUBLE) / len(list_filter(c50, lambda x: x IS NOT NULL)) END AS ma_50,
           CASE WHEN len(list_filter(v20, lambda x: x IS NOT NULL)) > 0 THEN list_reduce(list_filter(v20, lambda x: x IS NOT NULL), lambda a, b: a + b, 0.0::DOUBLE) / len(list_filter(v20, lambda x: x IS NOT NULL)) END AS avg_volume_20
    FROM frames
),
metrics AS (
    SELECT instrument_id, trade_date, close,
           ret AS "return",
           log_ret AS log_return,
           volatility_20, volatility_50,
           CASE WHEN first_close IS NOT NULL AND first_close <> 0 THEN close / first_close - 1 END AS cumulative_return,
           ma_20, ma_50, avg_volume_20,
           CASE WHEN avg_volume_20 <> 0 THEN volume / avg_volume_20 END AS volume_ratio_20,
           rolling_max_close,
           CASE WHEN rolling_max_close <> 0 THEN close / rolling_max_close - 1 END AS drawdown,
           first_close,
           volume
    FROM stats
),

WITH
-- include: staged_metrics
latest AS (
    SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY trade_date DESC) AS rn FROM with_ticker
)
SELECT ticker, trade_date, close, "return", cumulative_return, volatility_20, volatility_50, ma_20, ma_50,
       volume_ratio_20, rolling_max_close, drawdown
FROM latest WHERE rn = 1

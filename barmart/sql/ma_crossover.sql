WITH
-- include: staged_metrics
lagged AS (
    SELECT *, lag(close) OVER w AS pc, lag(ma_20) OVER w AS pm
    FROM with_ticker WINDOW w AS (PARTITION BY instrument_id ORDER BY trade_date)
)
SELECT ticker, trade_date, close, ma_20 FROM lagged
WHERE close > ma_20 AND pc IS NOT NULL AND pm IS NOT NULL AND pc <= pm

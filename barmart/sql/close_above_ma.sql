WITH
-- include: staged_metrics
done AS (SELECT 1)
SELECT ticker, trade_date, close, ma_20 FROM with_ticker
WHERE close > ma_20
ORDER BY trade_date DESC, ticker
LIMIT 10

WITH
-- include: staged_metrics
done AS (SELECT 1)
SELECT ticker, trade_date, "return" * 100 AS return_pct FROM with_ticker 
ORDER BY "return" DESC NULLS LAST, ticker, trade_date
LIMIT 10

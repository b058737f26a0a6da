WITH
-- include: staged_metrics
done AS (SELECT 1)
SELECT ticker, trade_date, volume_ratio_20 FROM with_ticker 
ORDER BY volume_ratio_20 DESC NULLS LAST, ticker, trade_date
LIMIT 10

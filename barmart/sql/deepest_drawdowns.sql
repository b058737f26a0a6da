WITH
-- include: staged_metrics
done AS (SELECT 1)
SELECT ticker, trade_date, drawdown FROM with_ticker 
ORDER BY drawdown ASC NULLS FIRST, ticker, trade_date
LIMIT 10

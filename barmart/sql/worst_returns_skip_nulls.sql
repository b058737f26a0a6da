WITH
-- include: staged_metrics
done AS (SELECT 1)
SELECT ticker, trade_date, "return" * 100 AS return_pct FROM with_ticker WHERE "return" IS NOT NULL
ORDER BY "return" ASC, ticker, trade_date
LIMIT 10

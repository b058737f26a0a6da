WITH
-- include: staged_ticker
done AS (SELECT 1)
SELECT ticker, min(trade_date) AS min_date, max(trade_date) AS max_date, count(*) AS total_rows
FROM st GROUP BY ticker ORDER BY ticker

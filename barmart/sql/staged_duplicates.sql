WITH
-- include: staged_ticker
done AS (SELECT 1)
SELECT ticker, trade_date, count(*) AS cnt FROM st GROUP BY ticker, trade_date HAVING count(*) > 1
ORDER BY ticker, trade_date

WITH
-- include: staged_metrics
done AS (SELECT 1)
-- Means fold each group's values in date order.
SELECT ticker, lpad(CAST(year(trade_date) AS VARCHAR), 4, '0') AS year,
       CASE WHEN len(list_filter(list("return" ORDER BY trade_date), lambda x: x IS NOT NULL)) > 0 THEN list_reduce(list_filter(list("return" ORDER BY trade_date), lambda x: x IS NOT NULL), lambda a, b: a + b, 0.0::DOUBLE) / len(list_filter(list("return" ORDER BY trade_date), lambda x: x IS NOT NULL)) END AS avg_return
FROM with_ticker GROUP BY ALL ORDER BY year, ticker

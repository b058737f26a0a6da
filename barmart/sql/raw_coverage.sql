SELECT ticker, min(trade_date) AS min_date, max(trade_date) AS max_date, count(*) AS total_rows
FROM raw_bars GROUP BY ticker ORDER BY ticker

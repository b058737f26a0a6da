SELECT ticker, trade_date, count(*) AS cnt FROM raw_bars GROUP BY ticker, trade_date HAVING count(*) > 1

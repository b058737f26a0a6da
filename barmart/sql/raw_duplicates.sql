SELECT ticker, trade_date, count(*) AS duplicate_count FROM raw_bars GROUP BY ticker, trade_date HAVING count(*) > 1

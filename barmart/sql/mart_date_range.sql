SELECT min(trade_date) AS min_date, max(trade_date) AS max_date FROM staged_bars

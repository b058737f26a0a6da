SELECT ticker, exchange, currency, created_at FROM instruments ORDER BY ticker

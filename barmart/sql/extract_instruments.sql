SELECT DISTINCT ticker, 'MOEX' AS exchange, 'RUB' AS currency
FROM raw_bars WHERE ticker IS NOT NULL AND length(trim(ticker, ' ')) > 0

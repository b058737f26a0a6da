WITH
-- include: normalized
done AS (SELECT 1)
SELECT ticker, trade_date, open, high, low, close, volume FROM normalized

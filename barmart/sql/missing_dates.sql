WITH cal AS (SELECT DISTINCT trade_date FROM staged_bars),
span AS (SELECT instrument_id, min(trade_date) AS lo, max(trade_date) AS hi FROM staged_bars GROUP BY instrument_id)
SELECT s.instrument_id, c.trade_date
FROM span s JOIN cal c ON c.trade_date BETWEEN s.lo AND s.hi
WHERE NOT EXISTS (SELECT 1 FROM staged_bars b WHERE b.instrument_id = s.instrument_id AND b.trade_date = c.trade_date)

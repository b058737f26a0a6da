WITH raw_src AS (SELECT * FROM raw_bars),
-- include: resolved_raw
done AS (SELECT 1)
SELECT i.instrument_id, r.trade_date, r.open, r.high, r.low, r.close, r.volume
FROM resolved r JOIN instruments i ON i.ticker = r.ticker

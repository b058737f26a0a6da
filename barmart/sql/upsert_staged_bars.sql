WITH raw_src AS (SELECT * FROM raw_bars),
-- include: resolved_raw
new AS (
    SELECT i.instrument_id, r.trade_date, r.open, r.high, r.low, r.close, r.volume
    FROM resolved r JOIN instruments i ON i.ticker = r.ticker
)
SELECT * FROM new
UNION ALL
SELECT * FROM staged_bars s
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.instrument_id = s.instrument_id AND n.trade_date = s.trade_date)

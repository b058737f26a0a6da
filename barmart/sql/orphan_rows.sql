SELECT * FROM staged_bars b
WHERE NOT EXISTS (SELECT 1 FROM instruments i WHERE i.instrument_id = b.instrument_id)

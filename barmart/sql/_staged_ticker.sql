st AS (SELECT i.ticker, b.* FROM staged_bars b JOIN instruments i ON i.instrument_id = b.instrument_id),

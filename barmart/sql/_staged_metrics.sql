bars_in AS (SELECT * FROM staged_bars),
-- include: metrics
with_ticker AS (
    SELECT i.ticker, m.* FROM metrics m JOIN instruments i ON i.instrument_id = m.instrument_id
),

cand AS (
    SELECT DISTINCT ticker FROM raw_src
    WHERE ticker IS NOT NULL AND length(trim(ticker, ' ')) > 0
      AND ticker NOT IN (SELECT ticker FROM dim_old)
),
dim AS (
    SELECT instrument_id, ticker FROM dim_old
    UNION ALL
    SELECT CAST((SELECT coalesce(max(instrument_id), 0) FROM dim_old) + row_number() OVER (ORDER BY ticker) AS BIGINT),
           ticker
    FROM cand
),
-- include: resolved_raw
new_staged AS (
    SELECT d.instrument_id, r.trade_date, r.open, r.high, r.low, r.close, r.volume
    FROM resolved r JOIN dim d ON d.ticker = r.ticker
),
staged_out AS (
    SELECT * FROM new_staged
    UNION ALL
    SELECT s.instrument_id, s.trade_date, s.open, s.high, s.low, s.close, s.volume FROM staged_old s
    WHERE NOT EXISTS (SELECT 1 FROM new_staged n WHERE n.instrument_id = s.instrument_id AND n.trade_date = s.trade_date)
),

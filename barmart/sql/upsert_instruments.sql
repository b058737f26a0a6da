WITH cand AS (
    SELECT DISTINCT ticker FROM raw_bars
    WHERE ticker IS NOT NULL AND length(trim(ticker, ' ')) > 0
      AND ticker NOT IN (SELECT ticker FROM instruments)
),
base AS (SELECT coalesce(max(instrument_id), 0) AS m FROM instruments)
SELECT instrument_id, ticker, exchange, currency, created_at FROM instruments
UNION ALL
SELECT CAST(base.m + row_number() OVER (ORDER BY ticker) AS BIGINT), ticker, 'MOEX', 'RUB',
       TIMESTAMPTZ '2027-01-01 00:00:00+00'
FROM cand, base

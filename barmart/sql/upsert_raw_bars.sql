WITH raw_existing AS (SELECT * FROM raw_bars),
-- include: normalized
batch AS (
    SELECT r.source, n.ticker, n.trade_date, n.open, n.high, n.low, n.close, n.volume,
           TIMESTAMPTZ '2027-01-01 00:00:00+00' AS ingested_at, r.started_at, r.run_id, n.fetched_at
    FROM normalized n JOIN load_runs r ON r.run_id = n.run_id
),
-- include: raw_merge
done AS (SELECT 1)
SELECT * FROM raw_out

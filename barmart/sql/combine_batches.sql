WITH
-- include: normalized
done AS (SELECT 1)
SELECT n.run_id, r.source, r.started_at, n.ticker, n.trade_date, n.open, n.high, n.low, n.close, n.volume
FROM normalized n JOIN load_runs r ON r.run_id = n.run_id

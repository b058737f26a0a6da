-- Tickers of the first load have the lowest ids, in ticker order.
WITH raw_existing AS (SELECT * FROM raw_bars WHERE false),
-- include: loader_batch
raw_src AS (SELECT * FROM raw_out),
dim_old AS (
    SELECT CAST(row_number() OVER (ORDER BY ticker) AS BIGINT) AS instrument_id, ticker
    FROM (SELECT DISTINCT ticker FROM batch WHERE started_at < TIMESTAMPTZ '2024-01-01 00:00:00+00')
),
staged_old AS (SELECT * FROM staged_bars WHERE false),
-- include: staging_build
bars_in AS (SELECT * FROM staged_out),
-- include: metrics
done AS (SELECT 1)
-- include: metrics_out

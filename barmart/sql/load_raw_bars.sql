WITH raw_existing AS (SELECT * FROM raw_bars),
-- include: loader_batch
done AS (SELECT 1)
SELECT * FROM raw_out

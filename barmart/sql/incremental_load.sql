WITH raw_existing AS (SELECT * FROM raw_bars),
-- include: loader_batch
raw_src AS (SELECT * FROM raw_out),
dim_old AS (SELECT * FROM instruments),
staged_old AS (SELECT * FROM staged_bars),
-- include: staging_build
bars_in AS (SELECT * FROM staged_out),
-- include: metrics
done AS (SELECT 1)
-- include: metrics_out

WITH raw_existing AS (SELECT * FROM raw_bars WHERE false),
-- include: loader_batch
raw_src AS (SELECT * FROM raw_out),
dim_old AS (SELECT * FROM instruments WHERE false),
staged_old AS (SELECT * FROM staged_bars WHERE false),
-- include: staging_build
bars_in AS (SELECT * FROM staged_out),
-- include: metrics
done AS (SELECT 1)
-- include: metrics_out

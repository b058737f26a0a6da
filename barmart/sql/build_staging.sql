WITH raw_src AS (SELECT * FROM raw_bars),
dim_old AS (SELECT * FROM instruments),
staged_old AS (SELECT * FROM staged_bars),
-- include: staging_build
done AS (SELECT 1)
SELECT * FROM staged_out

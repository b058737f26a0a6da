WITH raw_src AS (SELECT * FROM raw_bars),
-- include: resolved_raw
done AS (SELECT 1)
SELECT * FROM resolved

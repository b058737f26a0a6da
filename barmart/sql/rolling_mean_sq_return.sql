WITH bars_in AS (SELECT * FROM staged_bars),
-- include: metrics
done AS (SELECT 1)
SELECT instrument_id, trade_date,
       CASE WHEN len(list_filter(list_transform(r20, lambda x: x * x), lambda x: x IS NOT NULL)) > 0 THEN list_reduce(list_filter(list_transform(r20, lambda x: x * x), lambda x: x IS NOT NULL), lambda a, b: a + b, 0.0::DOUBLE) / len(list_filter(list_transform(r20, lambda x: x * x), lambda x: x IS NOT NULL)) END AS mean_sq_return_20,
       CASE WHEN len(list_filter(list_transform(r50, lambda x: x * x), lambda x: x IS NOT NULL)) > 0 THEN list_reduce(list_filter(list_transform(r50, lambda x: x * x), lambda x: x IS NOT NULL), lambda a, b: a + b, 0.0::DOUBLE) / len(list_filter(list_transform(r50, lambda x: x * x), lambda x: x IS NOT NULL)) END AS mean_sq_return_50
FROM frames

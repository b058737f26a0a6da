WITH
-- include: staged_ticker
done AS (SELECT 1)
SELECT ticker,
       CAST(sum(CASE WHEN high < low THEN 1 ELSE 0 END) AS BIGINT) AS bad_high_low,
       CAST(sum(CASE WHEN open < low OR open > high THEN 1 ELSE 0 END) AS BIGINT) AS open_outside_range,
       CAST(sum(CASE WHEN close < low OR close > high THEN 1 ELSE 0 END) AS BIGINT) AS close_outside_range,
       CAST(sum(CASE WHEN volume <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS bad_volume
FROM st GROUP BY ticker ORDER BY ticker

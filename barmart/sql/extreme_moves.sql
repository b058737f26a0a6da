WITH bars_in AS (SELECT * FROM staged_bars),
-- include: metrics
done AS (SELECT 1)
SELECT CAST(sum(CASE WHEN "return" > 0.02 THEN 1 ELSE 0 END) AS BIGINT) AS days_above_2pct,
       CAST(sum(CASE WHEN "return" < -0.02 THEN 1 ELSE 0 END) AS BIGINT) AS days_below_minus2pct,
       CAST(sum(CASE WHEN abs("return") > 0.05 THEN 1 ELSE 0 END) AS BIGINT) AS extreme_moves
FROM metrics

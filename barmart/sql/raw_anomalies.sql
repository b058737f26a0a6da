SELECT CAST(sum(CASE WHEN high < low THEN 1 ELSE 0 END) AS BIGINT) AS bad_high_low,
       CAST(sum(CASE WHEN volume <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS bad_volume
FROM raw_bars

WITH bars_in AS (SELECT * FROM staged_bars),
-- include: market_data
done AS (SELECT 1)
SELECT * FROM market_data

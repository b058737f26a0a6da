WITH bars_in AS (SELECT * FROM staged_bars),
-- include: market_data
done AS (SELECT 1)
SELECT trade_date, close, prev_close FROM market_data ORDER BY instrument_id, trade_date LIMIT 10

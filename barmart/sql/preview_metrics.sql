WITH bars_in AS (SELECT * FROM staged_bars),
-- include: metrics
done AS (SELECT 1)
SELECT trade_date, close, "return", log_return, volatility_20, volatility_50, cumulative_return,
       ma_20, ma_50, avg_volume_20, volume_ratio_20, drawdown
FROM metrics ORDER BY instrument_id, trade_date LIMIT 10

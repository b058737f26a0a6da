SELECT instrument_id, trade_date, close, "return", log_return, volatility_20, volatility_50, cumulative_return,
       ma_20, ma_50, avg_volume_20, volume_ratio_20, rolling_max_close, drawdown
FROM metrics

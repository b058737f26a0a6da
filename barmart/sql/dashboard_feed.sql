WITH
-- include: staged_metrics
done AS (SELECT 1)
SELECT ticker, trade_date, close, "return", cumulative_return, volatility_20, volatility_50, drawdown, volume_ratio_20
FROM with_ticker

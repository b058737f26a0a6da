WITH
-- include: staged_metrics
signs AS (
    SELECT *, CASE WHEN abs(close - ma_20) < 1e-12 * abs(ma_20) THEN 0 ELSE sign(close - ma_20) END AS side FROM with_ticker
),
lagged AS (
    SELECT *, lag(side) OVER (PARTITION BY instrument_id ORDER BY trade_date) AS before FROM signs
)
SELECT ticker, trade_date, close, ma_20 FROM lagged WHERE side < 0 AND before >= 0

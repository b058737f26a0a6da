WITH bars AS (
    SELECT i.ticker, s.trade_date, s.close,
           max(s.close) OVER (PARTITION BY s.instrument_id ORDER BY s.trade_date) AS highest
    FROM staged_bars s JOIN instruments i ON i.instrument_id = s.instrument_id
    WHERE s.close IS NOT NULL
),
highs AS (
    SELECT ticker, trade_date AS peak_date, close AS peak_close,
           lead(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS recovery_date
    FROM bars WHERE close = highest
)
SELECT h.ticker, h.peak_date, h.peak_close, arg_min(b.trade_date, (b.close, b.trade_date)) AS trough_date,
       min(b.close) AS trough_close, h.recovery_date,
       CASE WHEN h.peak_close <> 0 THEN min(b.close) / h.peak_close - 1 END AS depth, count(*) AS bars_below
FROM highs h JOIN bars b ON b.ticker = h.ticker AND b.trade_date > h.peak_date
                        AND (h.recovery_date IS NULL OR b.trade_date < h.recovery_date)
GROUP BY h.ticker, h.peak_date, h.peak_close, h.recovery_date

WITH bases AS (
    SELECT s.instrument_id, s.trade_date, s.close,
           (SELECT arg_max(b.close, b.trade_date) FROM staged_bars b WHERE b.instrument_id = s.instrument_id
            AND b.close IS NOT NULL AND b.trade_date <= s.trade_date - INTERVAL 1 MONTH) AS month,
           (SELECT arg_max(b.close, b.trade_date) FROM staged_bars b WHERE b.instrument_id = s.instrument_id
            AND b.close IS NOT NULL AND b.trade_date <= s.trade_date - INTERVAL 1 YEAR) AS year,
           (SELECT arg_max(b.close, b.trade_date) FROM staged_bars b WHERE b.instrument_id = s.instrument_id
            AND b.close IS NOT NULL AND b.trade_date < date_trunc('year', s.trade_date)) AS ytd
    FROM staged_bars s
)
SELECT instrument_id, trade_date, CASE WHEN month <> 0 THEN (close - month) / month END AS return_1m,
       CASE WHEN year <> 0 THEN (close - year) / year END AS return_1y, CASE WHEN ytd <> 0 THEN (close - ytd) / ytd END AS return_ytd
FROM bases

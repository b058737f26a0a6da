WITH rows_in AS (
    SELECT i.ticker, s.instrument_id, s.trade_date, s.close, lag(s.close) OVER w AS previous, lead(s.close, 5) OVER w AS close_5, lead(s.close, 20) OVER w AS close_20
    FROM staged_bars s JOIN instruments i ON i.instrument_id = s.instrument_id
    WINDOW w AS (PARTITION BY s.instrument_id ORDER BY s.trade_date)
),
ranked AS (
    SELECT *, (close - previous) / previous AS day_return,
           row_number() OVER (PARTITION BY instrument_id ORDER BY (close - previous) / previous, trade_date) AS place
    FROM rows_in WHERE close IS NOT NULL AND previous <> 0
)
SELECT ticker, place, trade_date, day_return AS return, CASE WHEN close <> 0 THEN (close_5 - close) / close END AS return_next_5,
       CASE WHEN close <> 0 THEN (close_20 - close) / close END AS return_next_20,
       (SELECT min(b.trade_date) FROM staged_bars b WHERE b.instrument_id = r.instrument_id AND b.trade_date > r.trade_date AND b.close >= r.previous) AS recovered_on
FROM ranked r WHERE place <= 5

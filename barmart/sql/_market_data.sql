market_data AS (
    SELECT instrument_id, trade_date, open, high, low, close, volume,
           lag(close) OVER (PARTITION BY instrument_id ORDER BY trade_date) AS prev_close
    FROM bars_in
),

WITH changes AS (
    SELECT *, close - last_value(close IGNORE NULLS) OVER (
        PARTITION BY instrument_id ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS change
    FROM staged_bars
),
so_far AS (
    SELECT instrument_id, trade_date, list(close) FILTER (close IS NOT NULL) OVER w AS closes,
           list(greatest(change, 0)) FILTER (change IS NOT NULL) OVER w AS gains,
           list(greatest(-change, 0)) FILTER (change IS NOT NULL) OVER w AS losses
    FROM changes WINDOW w AS (PARTITION BY instrument_id ORDER BY trade_date)
),
averages AS (
    SELECT instrument_id, trade_date,
           list_reduce(closes, lambda a, x: a + 2 / 13 * (x - a)) AS ema_12,
           list_reduce(closes, lambda a, x: a + 2 / 27 * (x - a)) AS ema_26,
           list_reduce(gains, lambda a, x: a + 1 / 14 * (x - a)) AS gain,
           list_reduce(losses, lambda a, x: a + 1 / 14 * (x - a)) AS loss
    FROM so_far
)
SELECT instrument_id, trade_date, ema_12, ema_26, CASE WHEN gain + loss <> 0 THEN 100 * gain / (gain + loss) END AS rsi_14
FROM averages

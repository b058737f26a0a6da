WITH marked AS (
    SELECT instrument_id, trade_date, lag(close) OVER w AS previous, close,
           last_value(close IGNORE NULLS) OVER w AS latest, max(close) OVER w AS highest
    FROM staged_bars WINDOW w AS (PARTITION BY instrument_id ORDER BY trade_date)
),
spans AS (SELECT instrument_id, min(trade_date) AS first_date, max(trade_date) AS last_date FROM staged_bars GROUP BY ALL),
days AS (SELECT DISTINCT trade_date FROM staged_bars),
listed AS (
    SELECT d.trade_date, m.latest < m.highest AS slump
    FROM days d JOIN spans s ON d.trade_date BETWEEN s.first_date AND s.last_date
    ASOF JOIN marked m ON m.instrument_id = s.instrument_id AND m.trade_date <= d.trade_date
),
moves AS (
    SELECT trade_date, count(*) FILTER ((close - previous) / previous > 0) AS advancing, count(*) FILTER ((close - previous) / previous < 0) AS declining,
           count(*) FILTER ((close - previous) / previous = 0) AS unchanged
    FROM (SELECT trade_date, close, nullif(previous, 0) AS previous FROM marked) GROUP BY ALL
)
SELECT trade_date, count(*) AS listed, any_value(advancing) AS advancing, any_value(declining) AS declining,
       any_value(unchanged) AS unchanged, count(*) FILTER (slump) AS in_slump, count(*) FILTER (slump) / count(*) AS share_in_slump
FROM listed JOIN moves USING (trade_date) GROUP BY trade_date

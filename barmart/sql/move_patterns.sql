WITH closes AS (
    SELECT i.ticker, s.instrument_id, s.trade_date, s.close, row_number() OVER w AS place, lag(s.close) OVER w AS previous
    FROM staged_bars s JOIN instruments i ON i.instrument_id = s.instrument_id
    WINDOW w AS (PARTITION BY s.instrument_id ORDER BY s.trade_date)
),
moves AS (
    SELECT *, CASE WHEN previous <> 0 THEN (close - previous) / previous END AS move FROM closes
),
patterns AS (SELECT unnest(['DDDU', 'UUUD', 'DUDUD']) AS pattern),
letters AS (
    SELECT pattern, unnest(range(1, length(pattern) + 1)) AS letter FROM patterns
),
complete AS (
    SELECT l.pattern, m.ticker, m.instrument_id, m.place - l.letter AS base
    FROM letters l JOIN moves m ON sign(m.move) = CASE substring(l.pattern, l.letter, 1) WHEN 'U' THEN 1 ELSE -1 END
    GROUP BY ALL HAVING count(*) = length(l.pattern)
)
SELECT c.ticker, c.pattern, s.trade_date AS start_date, e.trade_date AS end_date, e.close / s.previous - 1 AS pattern_return, n.move AS next_return
FROM complete c
JOIN moves s ON s.instrument_id = c.instrument_id AND s.place = c.base + 1
JOIN moves e ON e.instrument_id = c.instrument_id AND e.place = c.base + length(c.pattern)
LEFT JOIN moves n ON n.instrument_id = c.instrument_id AND n.place = c.base + length(c.pattern) + 1

WITH rolled AS (
    SELECT i.ticker, p.period, CAST(date_trunc(p.period, s.trade_date) AS DATE) AS period_start,
           first(s.open ORDER BY s.trade_date) FILTER (s.open IS NOT NULL) AS open, max(s.high) AS high, min(s.low) AS low,
           last(s.close ORDER BY s.trade_date) FILTER (s.close IS NOT NULL) AS close,
           CAST(sum(s.volume) AS BIGINT) AS volume, count(*) AS bars
    FROM staged_bars s JOIN instruments i ON i.instrument_id = s.instrument_id
    CROSS JOIN (VALUES ('week'), ('month'), ('year')) p(period)
    GROUP BY ALL
),
compared AS (SELECT *, lag(close) OVER (PARTITION BY ticker, period ORDER BY period_start) AS previous FROM rolled)
SELECT ticker, period, period_start, open, high, low, close, volume, bars,
       CASE WHEN previous <> 0 THEN (close - previous) / previous END AS "return"
FROM compared

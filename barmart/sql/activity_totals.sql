SELECT CASE grouping(exchange, year) WHEN 0 THEN 'exchange_year' WHEN 1 THEN 'exchange' WHEN 2 THEN 'year' ELSE 'total' END AS level,
       exchange, year, count(DISTINCT instrument_id) AS instruments, count(*) AS bars, sum(volume)::BIGINT AS volume, sum(close * volume) AS turnover
FROM (
    SELECT s.*, i.exchange, strftime(s.trade_date, '%Y') AS year
    FROM staged_bars s LEFT JOIN instruments i ON i.instrument_id = s.instrument_id
)
GROUP BY GROUPING SETS ((exchange, year), (exchange), (year), ())
HAVING count(*) > 0

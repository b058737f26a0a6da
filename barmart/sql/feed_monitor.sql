WITH counted AS (
    SELECT *, count(*) AS n FROM candles GROUP BY ALL
)
SELECT date_trunc('hour', fetched_at) AS hour, count(*) AS candles, sum(n - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (substring(begin, 1, 10)::DATE < (fetched_at AT TIME ZONE 'UTC')::DATE) AS late_candles,
       count(*) FILTER (open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
                        OR 'nan' IN (open::VARCHAR, high::VARCHAR, low::VARCHAR, close::VARCHAR)) AS incomplete_candles,
       min(substring(begin, 1, 10)::DATE) AS oldest_trade_date
FROM counted GROUP BY ALL

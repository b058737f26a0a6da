WITH c AS (
    SELECT 'source' AS column_name, count(*) FILTER (WHERE source IS NULL) AS null_rows FROM raw_bars
    UNION ALL SELECT 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM raw_bars
    UNION ALL SELECT 'trade_date', count(*) FILTER (WHERE trade_date IS NULL) FROM raw_bars
    UNION ALL SELECT 'ingested_at', count(*) FILTER (WHERE ingested_at IS NULL) FROM raw_bars
    UNION ALL SELECT 'close', count(*) FILTER (WHERE close IS NULL) FROM raw_bars
)
SELECT column_name, null_rows FROM c WHERE null_rows > 0

SELECT 'raw_bars_daily' AS table_name, count(*) AS row_count FROM raw_bars
UNION ALL SELECT 'stg_instruments', count(*) FROM instruments
UNION ALL SELECT 'stg_bars_daily', count(*) FROM staged_bars
UNION ALL SELECT 'mart_market_data', CAST(0 AS BIGINT)
UNION ALL SELECT 'mart_market_metrics', CAST(0 AS BIGINT)

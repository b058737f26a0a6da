SELECT 'mart_market_data' AS table_name, count(*) AS row_count FROM staged_bars
UNION ALL SELECT 'mart_market_metrics', count(*) FROM staged_bars

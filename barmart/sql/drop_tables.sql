SELECT * FROM (VALUES
    ('mart_market_metrics', false, false),
    ('mart_market_data', false, false),
    ('stg_bars_daily', true, false),
    ('stg_instruments', true, false),
    ('raw_bars_daily', true, false)) AS t(table_name, existed, remains)

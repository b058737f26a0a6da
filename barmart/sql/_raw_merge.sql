ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY source, ticker, trade_date
        ORDER BY started_at DESC, run_id DESC, fetched_at DESC,
                 open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                 close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM batch
),
winners AS (SELECT source, ticker, trade_date, open, high, low, close, volume, ingested_at FROM ranked WHERE rn = 1),
raw_out AS (
    SELECT * FROM winners
    UNION ALL
    SELECT e.source, e.ticker, e.trade_date, e.open, e.high, e.low, e.close, e.volume, e.ingested_at
    FROM raw_existing e
    WHERE NOT EXISTS (SELECT 1 FROM winners w
                      WHERE w.source = e.source AND w.ticker = e.ticker AND w.trade_date = e.trade_date)
),

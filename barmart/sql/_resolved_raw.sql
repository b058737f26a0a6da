resolved AS (
    SELECT ticker, trade_date, source, open, high, low, close, volume, ingested_at
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker, trade_date
                                       ORDER BY ingested_at DESC NULLS LAST, source ASC) AS rn
          FROM raw_src)
    WHERE rn = 1
),

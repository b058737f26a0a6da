WITH
-- include: run_lists
-- include: normalized
batch AS (
    SELECT r.source, n.*, r.started_at
    FROM normalized n JOIN run_lists r ON r.run_id = n.run_id
    WHERE list_contains(r.wanted, n.ticker)
      AND n.trade_date >= CAST(coalesce(r.start_arg, '2010-01-01') AS DATE)
      AND n.trade_date <= coalesce(CAST(r.end_arg AS DATE), CAST(r.started_at AS DATE))
),
writes AS (
    SELECT * FROM batch
    QUALIFY row_number() OVER (
        PARTITION BY source, ticker, trade_date, started_at
        ORDER BY run_id DESC, fetched_at DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                 close DESC NULLS LAST, volume DESC NULLS LAST) = 1
),
versions AS (
    SELECT * FROM writes
    WINDOW w AS (PARTITION BY source, ticker, trade_date ORDER BY started_at)
    QUALIFY row_number() OVER w = 1
         OR open IS DISTINCT FROM lag(open) OVER w OR high IS DISTINCT FROM lag(high) OVER w
         OR low IS DISTINCT FROM lag(low) OVER w OR close IS DISTINCT FROM lag(close) OVER w
         OR volume IS DISTINCT FROM lag(volume) OVER w
)
SELECT source, ticker, trade_date, open, high, low, close, volume, started_at AS valid_from,
       lead(started_at) OVER (PARTITION BY source, ticker, trade_date ORDER BY started_at) AS valid_to
FROM versions

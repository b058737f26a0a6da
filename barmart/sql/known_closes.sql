WITH
-- include: run_lists
asked AS (SELECT DISTINCT run_id, started_at, unnest(wanted) AS ticker FROM run_lists),
fetched AS (
    SELECT ticker, fetched_at, max((substring(begin, 1, 10)::DATE, fetched_at, close)) AS best
    FROM candles WHERE close::VARCHAR <> 'nan' GROUP BY ALL
),
known AS (
    SELECT a.run_id, a.ticker, a.started_at, max(f.best) AS best
    FROM asked a LEFT JOIN fetched f ON f.ticker = a.ticker AND f.fetched_at < a.started_at
    GROUP BY ALL
)
SELECT run_id, ticker, best[1] AS trade_date, best[3] AS close, best[2] AS fetched_at,
       date_diff('day', best[1], (started_at AT TIME ZONE 'UTC')::DATE)::INT AS days_behind
FROM known

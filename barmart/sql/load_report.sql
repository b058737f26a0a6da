WITH
-- include: run_lists
req AS (SELECT DISTINCT run_id, unnest(wanted) AS ticker FROM run_lists),
cnt AS (SELECT run_id, ticker, count(*) AS n FROM candles GROUP BY run_id, ticker)
SELECT q.run_id, q.ticker, CAST(coalesce(c.n, 0) AS BIGINT) AS fetched_rows
FROM req q LEFT JOIN cnt c ON c.run_id = q.run_id AND c.ticker = q.ticker

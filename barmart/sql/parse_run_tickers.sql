WITH
-- include: run_lists
entries AS (SELECT run_id, unnest(wanted) AS ticker, unnest(range(1, len(wanted) + 1)) AS pos FROM run_lists)
SELECT run_id, ticker, CAST(min(pos) AS INTEGER) AS position FROM entries GROUP BY run_id, ticker

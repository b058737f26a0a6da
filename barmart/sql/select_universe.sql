WITH
-- include: run_lists
watch AS (SELECT DISTINCT unnest(wanted) AS ticker FROM run_lists)
SELECT * FROM candles
WHERE ticker IN (SELECT ticker FROM watch)
  AND substr(begin, 1, 10) >= '2010-01-01' AND substr(begin, 1, 10) <= '2027-01-01'

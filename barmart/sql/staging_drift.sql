WITH raw_src AS (SELECT * FROM raw_bars),
-- include: resolved_raw
fresh AS (
    SELECT i.instrument_id, r.trade_date, r.open, r.high, r.low, r.close, r.volume
    FROM resolved r JOIN instruments i ON i.ticker = r.ticker
),
both_sides AS (
    SELECT coalesce(f.instrument_id, s.instrument_id) AS instrument_id,
           f.trade_date IS NOT NULL AS in_fresh, s.trade_date IS NOT NULL AS in_staged,
           (f.open IS DISTINCT FROM s.open OR f.high IS DISTINCT FROM s.high OR f.low IS DISTINCT FROM s.low
            OR f.close IS DISTINCT FROM s.close OR f.volume IS DISTINCT FROM s.volume) AS differs
    FROM fresh f FULL OUTER JOIN staged_bars s ON f.instrument_id = s.instrument_id AND f.trade_date = s.trade_date
),
per AS (
    SELECT instrument_id,
           count(*) FILTER (WHERE in_fresh AND NOT in_staged) AS missing,
           count(*) FILTER (WHERE in_fresh AND in_staged AND differs) AS changed,
           count(*) FILTER (WHERE in_staged AND NOT in_fresh) AS stale
    FROM both_sides GROUP BY instrument_id
)
SELECT i.ticker, p.missing, p.changed, p.stale
FROM per p JOIN instruments i ON i.instrument_id = p.instrument_id
WHERE p.missing + p.changed + p.stale > 0
ORDER BY i.ticker

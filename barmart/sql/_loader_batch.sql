-- include: run_lists
-- include: normalized
batch AS (
    SELECT r.source, n.ticker, n.trade_date, n.open, n.high, n.low, n.close, n.volume,
           r.started_at AS ingested_at, r.started_at, r.run_id, n.fetched_at
    FROM normalized n JOIN run_lists r ON r.run_id = n.run_id
    WHERE list_contains(r.wanted, n.ticker)
      AND n.trade_date >= CAST(coalesce(r.start_arg, '2010-01-01') AS DATE)
      AND n.trade_date <= coalesce(CAST(r.end_arg AS DATE), CAST(r.started_at AS DATE))
),
-- include: raw_merge

run_lists AS (
    SELECT run_id, source, started_at, start_arg, end_arg,
           list_filter(list_transform(string_split(coalesce(tickers_arg, ''), ','), lambda x: upper(trim(x, ' '))),
                       lambda x: length(x) > 0) AS wanted
    FROM load_runs
),

SELECT ticker, trade_date, count(*) AS sources, min(close) AS min_close, max(close) AS max_close,
       min(volume) AS min_volume, max(volume) AS max_volume
FROM raw_bars GROUP BY ticker, trade_date
HAVING count(DISTINCT coalesce(CAST(close AS VARCHAR), 'NULL') || '|' || coalesce(CAST(volume AS VARCHAR), 'NULL')) > 1

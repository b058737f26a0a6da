WITH bars_in AS (SELECT * FROM staged_bars),
-- include: metrics
done AS (SELECT 1)
SELECT instrument_id, trade_date, avg_volume_20 FROM metrics

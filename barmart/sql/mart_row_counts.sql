SELECT count(*) AS mart_data_rows, count(*) AS mart_metrics_rows FROM staged_bars

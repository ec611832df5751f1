-- weekday_hour_heatmap: reference result in DuckDB SQL over views named after the tables.
SELECT weekday_flag, hour, CAST(SUM(total_price) AS BIGINT) AS revenue, COUNT(DISTINCT receipt_id) AS receipts
FROM pos_records GROUP BY weekday_flag, hour

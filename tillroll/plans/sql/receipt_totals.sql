-- receipt_totals: reference result in DuckDB SQL over views named after the tables.
SELECT receipt_id, COUNT(*) AS lines, CAST(SUM(item_count) AS BIGINT) AS units, CAST(SUM(total_price) AS BIGINT) AS amount,
       COUNT(DISTINCT category_name) AS categories
FROM pos_records GROUP BY receipt_id

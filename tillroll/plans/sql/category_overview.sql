-- category_overview: reference result in DuckDB SQL over views named after the tables.
SELECT category_name, COUNT(*) AS lines, COUNT(DISTINCT receipt_id) AS receipts, COUNT(DISTINCT item_name) AS items,
       CAST(SUM(item_count) AS BIGINT) AS total_count, CAST(SUM(total_price) AS BIGINT) AS total_price, COUNT(*) FILTER (WHERE item_count < 0) AS return_lines
FROM pos_records GROUP BY category_name

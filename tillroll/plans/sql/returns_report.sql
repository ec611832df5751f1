-- returns_report: reference result in DuckDB SQL over views named after the tables.
SELECT category_name, item_name, COUNT(*) AS return_lines, -CAST(SUM(item_count) AS BIGINT) AS returned_units,
       -CAST(SUM(total_price) AS BIGINT) AS refunded
FROM pos_records WHERE item_count < 0 GROUP BY category_name, item_name

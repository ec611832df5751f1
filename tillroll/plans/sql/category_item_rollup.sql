-- category_item_rollup: reference result in DuckDB SQL over views named after the tables.
SELECT CAST(GROUPING(category_name, item_name) AS INTEGER) AS level, category_name, item_name, CAST(SUM(item_count) AS BIGINT) AS total_count, CAST(SUM(total_price) AS BIGINT) AS total_price
FROM pos_records GROUP BY ROLLUP (category_name, item_name)

-- sales_by_year_month: reference result in DuckDB SQL over views named after the tables.
SELECT category_name, item_name, year, month, CAST(SUM(item_count) AS BIGINT) AS total_count, CAST(SUM(total_price) AS BIGINT) AS total_price, COUNT(*) AS lines FROM pos_records GROUP BY category_name, item_name, year, month

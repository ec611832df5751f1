-- sales_cube_hour_age: reference result in DuckDB SQL over views named after the tables.
SELECT CAST(GROUPING(category_name, hour, buyer_age) AS INTEGER) AS level, category_name, hour, buyer_age, CAST(SUM(item_count) AS BIGINT) AS total_count, CAST(SUM(total_price) AS BIGINT) AS total_price
FROM pos_records GROUP BY CUBE (category_name, hour, buyer_age)

-- sales_by_location: reference result in DuckDB SQL over views named after the tables.
SELECT location, category_name, CAST(SUM(item_count) AS BIGINT) AS total_count, CAST(SUM(total_price) AS BIGINT) AS total_price, COUNT(DISTINCT receipt_id) AS receipts FROM pos_records GROUP BY location, category_name

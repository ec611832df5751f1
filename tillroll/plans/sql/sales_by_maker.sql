-- sales_by_maker: reference result in DuckDB SQL over views named after the tables.
SELECT maker, category_name, CAST(SUM(item_count) AS BIGINT) AS total_count, CAST(SUM(total_price) AS BIGINT) AS total_price, COUNT(DISTINCT jan_code) AS barcodes FROM pos_records GROUP BY maker, category_name

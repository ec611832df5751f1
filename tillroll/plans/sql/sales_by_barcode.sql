-- sales_by_barcode: reference result in DuckDB SQL over views named after the tables.
SELECT jan_code, CAST(SUM(item_count) AS BIGINT) AS total_count, CAST(SUM(total_price) AS BIGINT) AS total_price, COUNT(*) AS lines, COUNT(DISTINCT item_name) AS names FROM pos_records GROUP BY jan_code

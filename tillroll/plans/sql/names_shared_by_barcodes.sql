-- names_shared_by_barcodes: reference result in DuckDB SQL over views named after the tables.
SELECT item_name, COUNT(DISTINCT jan_code) AS barcodes, CAST(SUM(total_price) AS BIGINT) AS revenue
FROM pos_records WHERE item_name IS NOT NULL GROUP BY item_name HAVING COUNT(DISTINCT jan_code) >= 2

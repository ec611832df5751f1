-- unknown_barcode_sales: reference result in DuckDB SQL over views named after the tables.
SELECT jan_code, COUNT(*) AS lines, CAST(SUM(total_price) AS BIGINT) AS revenue
FROM pos_records r WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.jan_code = r.jan_code)
GROUP BY jan_code

-- unit_price_range_per_barcode: reference result in DuckDB SQL over views named after the tables.
SELECT jan_code, MIN(unit_price) AS min_price, MAX(unit_price) AS max_price, COUNT(DISTINCT unit_price) AS prices
FROM pos_records WHERE unit_price IS NOT NULL GROUP BY jan_code

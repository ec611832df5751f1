-- category_mismatch_lines: reference result in DuckDB SQL over views named after the tables.
SELECT r.jan_code, r.category_name AS line_category, p.category_name AS master_category, COUNT(*) AS lines
FROM pos_records r JOIN products p ON r.jan_code = p.jan_code
WHERE r.category_name IS DISTINCT FROM p.category_name
GROUP BY r.jan_code, r.category_name, p.category_name

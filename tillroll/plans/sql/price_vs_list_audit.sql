-- price_vs_list_audit: reference result in DuckDB SQL over views named after the tables.
SELECT r.jan_code, p.list_price, COUNT(*) AS lines, COUNT(*) FILTER (WHERE r.unit_price <> p.list_price) AS off_lines,
       MIN(r.unit_price) AS min_price, MAX(r.unit_price) AS max_price
FROM pos_records r JOIN products p ON r.jan_code = p.jan_code
WHERE r.unit_price IS NOT NULL
GROUP BY r.jan_code, p.list_price
HAVING COUNT(*) FILTER (WHERE r.unit_price <> p.list_price) > 0

-- product_families: reference result in DuckDB SQL over views named after the tables.
WITH RECURSIVE named AS (
  SELECT DISTINCT jan_code, trim(regexp_replace(item_name, '[ \t\n\r\f\x0B\x{3000}]+', ' ', 'g'), ' ') AS name
  FROM (SELECT jan_code, item_name FROM pos_records UNION SELECT jan_code, item_name FROM products
        UNION SELECT jan_code, item_name FROM product_changes)
), links AS (
  SELECT DISTINCT a.jan_code, b.jan_code AS other FROM named a JOIN named b ON a.name = b.name AND a.name <> ''
), reached AS (
  SELECT DISTINCT jan_code, jan_code AS other FROM named
  UNION SELECT r.jan_code, l.other FROM reached r JOIN links l ON r.other = l.jan_code
), family AS (
  SELECT jan_code, MIN(other) AS family_id, COUNT(*) AS barcodes FROM reached GROUP BY jan_code
), revenue AS (
  SELECT family_id, CAST(SUM(COALESCE(total_price, 0)) AS BIGINT) AS revenue
  FROM family LEFT JOIN pos_records USING (jan_code) GROUP BY family_id
)
SELECT jan_code, family_id, barcodes, revenue AS family_revenue FROM family JOIN revenue USING (family_id)

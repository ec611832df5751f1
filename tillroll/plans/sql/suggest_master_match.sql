-- suggest_master_match: reference result in DuckDB SQL over views named after the tables.
WITH sold AS (
  SELECT DISTINCT jan_code, trim(regexp_replace(item_name, '[ \t\n\r\f\x0B\x{3000}]+', ' ', 'g'), ' ') AS name FROM pos_records
  WHERE item_name IS NOT NULL AND jan_code NOT IN (SELECT jan_code FROM products)
), listed AS (
  SELECT DISTINCT jan_code, item_name, trim(regexp_replace(item_name, '[ \t\n\r\f\x0B\x{3000}]+', ' ', 'g'), ' ') AS name FROM products
), paired AS (
  SELECT name, list_distinct([substr(name, i, 2) FOR i IN range(1, length(name))]) AS pairs
  FROM (SELECT name FROM sold UNION SELECT name FROM listed)
), compared AS (
  SELECT s.jan_code, l.jan_code AS master_code, l.item_name AS master_name,
         MAX(len(list_intersect(a.pairs, b.pairs)) / len(list_distinct(list_concat(a.pairs, b.pairs)))) AS similarity
  FROM sold s JOIN paired a ON a.name = s.name, listed l JOIN paired b ON b.name = l.name
  WHERE len(a.pairs) + len(b.pairs) > 0 GROUP BY ALL
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY jan_code ORDER BY similarity DESC, master_code) AS rank FROM compared WHERE similarity >= 0.3
)
SELECT jan_code, CAST(rank AS INTEGER) AS rank, master_code, master_name, similarity FROM ranked WHERE rank <= 3

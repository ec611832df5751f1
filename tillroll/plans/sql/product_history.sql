-- product_history: reference result in DuckDB SQL over views named after the tables.
WITH ch AS (SELECT DISTINCT * FROM product_changes),
ev AS (
  SELECT jan_code, 'I' AS op, 0 AS phase, CAST(NULL AS TIMESTAMP) AS changed_at, CAST(NULL AS BIGINT) AS change_id,
         item_name, maker, category_name, list_price FROM products
  UNION ALL
  SELECT jan_code, op, 1 AS phase, changed_at, change_id, item_name, maker, category_name, list_price FROM ch
),
n AS (SELECT *, LEAD(changed_at) OVER (PARTITION BY jan_code ORDER BY phase, changed_at, change_id) AS valid_to FROM ev),
v AS (SELECT * FROM n WHERE op <> 'D' AND (valid_to IS NULL OR changed_at IS NULL OR changed_at <> valid_to))
SELECT jan_code, CAST(ROW_NUMBER() OVER (PARTITION BY jan_code ORDER BY phase, changed_at, change_id) AS INTEGER) AS version,
       changed_at AS valid_from, valid_to, item_name, maker, category_name, list_price
FROM v

-- apply_product_changes: reference result in DuckDB SQL over views named after the tables.
WITH ch AS (SELECT DISTINCT * FROM product_changes),
ev AS (
  SELECT jan_code, 'I' AS op, 0 AS phase, CAST(NULL AS TIMESTAMP) AS changed_at, CAST(NULL AS BIGINT) AS change_id,
         item_name, maker, category_name, list_price FROM products
  UNION ALL
  SELECT jan_code, op, 1 AS phase, changed_at, change_id, item_name, maker, category_name, list_price FROM ch
),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY jan_code ORDER BY phase DESC, changed_at DESC, change_id DESC) AS rn FROM ev)
SELECT jan_code, item_name, maker, category_name, list_price FROM r WHERE rn = 1 AND op <> 'D'

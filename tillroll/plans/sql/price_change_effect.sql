-- price_change_effect: reference result in DuckDB SQL over views named after the tables.
WITH history AS (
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
), priced AS (
  SELECT jan_code, valid_from AS changed_at, LAG(list_price) OVER w AS old_price, list_price AS new_price, LAG(valid_to) OVER w AS ended
  FROM history WINDOW w AS (PARTITION BY jan_code ORDER BY version)
), sales AS (
  SELECT jan_code, item_count, total_price,
         TRY_CAST(lpad(ltrim(year, '0'), 4, '0') || '-' || lpad(ltrim(month, '0'), 2, '0') || '-' || lpad(ltrim(day, '0'), 2, '0') AS DATE) AS sold
  FROM pos_records
  WHERE regexp_full_match(year, '[0-9]+') AND regexp_full_match(month, '[0-9]+') AND regexp_full_match(day, '[0-9]+')
)
SELECT p.jan_code, changed_at, old_price, new_price,
       CAST(COALESCE(SUM(item_count) FILTER (sold < CAST(changed_at AS DATE)), 0) AS BIGINT) AS units_before,
       CAST(COALESCE(SUM(item_count) FILTER (sold > CAST(changed_at AS DATE)), 0) AS BIGINT) AS units_after,
       CAST(COALESCE(SUM(total_price) FILTER (sold < CAST(changed_at AS DATE)), 0) AS BIGINT) AS revenue_before,
       CAST(COALESCE(SUM(total_price) FILTER (sold > CAST(changed_at AS DATE)), 0) AS BIGINT) AS revenue_after
FROM priced p LEFT JOIN sales s
  ON s.jan_code = p.jan_code AND sold BETWEEN CAST(changed_at AS DATE) - 28 AND CAST(changed_at AS DATE) + 28
WHERE ended = changed_at AND old_price <> new_price
GROUP BY p.jan_code, changed_at, old_price, new_price

-- buyer_profile_by_category: reference result in DuckDB SQL over views named after the tables.
WITH g AS (
  SELECT category_name, buyer_age, buyer_sex, COUNT(*) AS lines, CAST(SUM(item_count) AS BIGINT) AS units,
         CAST(SUM(total_price) AS BIGINT) AS revenue
  FROM pos_records
  WHERE buyer_age IN ('1', '2', '3', '4') AND buyer_sex IN ('1', '2')
  GROUP BY category_name, buyer_age, buyer_sex
), c AS (
  SELECT *, SUM(revenue) OVER (PARTITION BY category_name) AS category_revenue FROM g
)
SELECT category_name, buyer_age, buyer_sex, lines, units, revenue,
       CASE WHEN category_revenue <> 0 THEN CAST(revenue AS DOUBLE) / category_revenue END AS share
FROM c

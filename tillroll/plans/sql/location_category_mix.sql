-- location_category_mix: reference result in DuckDB SQL over views named after the tables.
WITH m AS (
  SELECT location, category_name, CAST(SUM(total_price) AS BIGINT) AS revenue FROM pos_records GROUP BY location, category_name
), c AS (
  SELECT *, CAST(SUM(revenue) OVER (PARTITION BY location) AS BIGINT) AS location_revenue FROM m
)
SELECT *, CASE WHEN location_revenue <> 0 THEN CAST(revenue AS DOUBLE) / location_revenue END AS share FROM c

-- top_items_per_category: reference result in DuckDB SQL over views named after the tables.
WITH t AS (
  SELECT category_name, item_name, CAST(SUM(total_price) AS BIGINT) AS total_price
  FROM pos_records WHERE item_name IS NOT NULL GROUP BY category_name, item_name
), r AS (
  SELECT *, CAST(RANK() OVER (PARTITION BY category_name ORDER BY total_price DESC NULLS LAST) AS INTEGER) AS rank FROM t
)
SELECT * FROM r WHERE rank <= 10

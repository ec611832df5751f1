-- price_mismatch_audit: reference result in DuckDB SQL over views named after the tables.
WITH k AS (
  SELECT receipt_id, jan_code, unit_price, item_count, total_price, CAST(unit_price AS BIGINT) * item_count AS expected
  FROM pos_records WHERE unit_price IS NOT NULL AND item_count IS NOT NULL AND total_price IS NOT NULL
)
SELECT *, CASE WHEN item_count < 0 THEN 'return' WHEN total_price >= 0 AND total_price < expected THEN 'discount' ELSE 'overcharge' END AS kind
FROM k WHERE total_price <> expected

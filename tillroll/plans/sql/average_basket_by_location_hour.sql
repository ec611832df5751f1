-- average_basket_by_location_hour: reference result in DuckDB SQL over views named after the tables.
WITH r AS (
  SELECT receipt_id, MIN(location) AS location, MIN(hour) AS hour, CAST(SUM(total_price) AS BIGINT) AS amount
  FROM pos_records GROUP BY receipt_id
)
SELECT location, hour, COUNT(*) AS receipts, AVG(amount) AS avg_amount FROM r GROUP BY location, hour

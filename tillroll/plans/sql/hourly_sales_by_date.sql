-- hourly_sales_by_date: reference result in DuckDB SQL over views named after the tables.
WITH d AS (SELECT *, CASE WHEN regexp_full_match(year, '[0-9]+') AND regexp_full_match(month, '[0-9]+') AND regexp_full_match(day, '[0-9]+') AND TRY_CAST(year AS BIGINT) BETWEEN 1 AND 9999 THEN CAST(try_strptime(printf('%04d-%02d-%02d', CAST(year AS BIGINT), CAST(month AS BIGINT), CAST(day AS BIGINT)), '%Y-%m-%d') AS DATE) END AS sale_date FROM pos_records)
SELECT category_name, item_name, sale_date, hour, CAST(SUM(item_count) AS BIGINT) AS total_count,
       CAST(SUM(total_price) AS BIGINT) AS total_price, COUNT(*) AS lines
FROM d WHERE sale_date IS NOT NULL GROUP BY category_name, item_name, sale_date, hour

-- monthly_category_growth: reference result in DuckDB SQL over views named after the tables.
WITH d AS (SELECT *, CASE WHEN regexp_full_match(year, '[0-9]+') AND regexp_full_match(month, '[0-9]+') AND regexp_full_match(day, '[0-9]+') AND TRY_CAST(year AS BIGINT) BETWEEN 1 AND 9999 THEN CAST(try_strptime(printf('%04d-%02d-%02d', CAST(year AS BIGINT), CAST(month AS BIGINT), CAST(day AS BIGINT)), '%Y-%m-%d') AS DATE) END AS sale_date FROM pos_records),
m AS (
  SELECT category_name, CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
         CAST(SUM(total_price) AS BIGINT) AS revenue
  FROM d WHERE sale_date IS NOT NULL GROUP BY ALL
)
SELECT m.category_name, m.year, m.month, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue IS NOT NULL AND p.revenue <> 0 THEN CAST(m.revenue - p.revenue AS DOUBLE) / p.revenue END AS growth
FROM m LEFT JOIN m AS p
  ON p.category_name IS NOT DISTINCT FROM m.category_name AND p.year * 12 + p.month = m.year * 12 + m.month - 1

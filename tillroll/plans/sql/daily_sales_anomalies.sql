-- daily_sales_anomalies: reference result in DuckDB SQL over views named after the tables.
WITH d AS (SELECT *, CASE WHEN regexp_full_match(year, '[0-9]+') AND regexp_full_match(month, '[0-9]+') AND regexp_full_match(day, '[0-9]+') AND TRY_CAST(year AS BIGINT) BETWEEN 1 AND 9999 THEN CAST(try_strptime(printf('%04d-%02d-%02d', CAST(year AS BIGINT), CAST(month AS BIGINT), CAST(day AS BIGINT)), '%Y-%m-%d') AS DATE) END AS sale_date FROM pos_records),
daily AS (
  SELECT category_name, sale_date, CAST(SUM(total_price) AS BIGINT) AS revenue FROM d WHERE sale_date IS NOT NULL GROUP BY category_name, sale_date
),
bounds AS (SELECT category_name, MIN(sale_date) AS f, MAX(sale_date) AS l FROM daily GROUP BY category_name),
cal AS (SELECT category_name, CAST(unnest(range(f, l + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS sale_date FROM bounds),
dense AS (
  SELECT cal.category_name, cal.sale_date, COALESCE(daily.revenue, 0) AS revenue
  FROM cal LEFT JOIN daily ON daily.category_name IS NOT DISTINCT FROM cal.category_name AND daily.sale_date = cal.sale_date
),
w AS (
  SELECT *,
    COALESCE(SUM(CAST(revenue AS HUGEINT)) OVER win, 0) AS s,
    COALESCE(SUM(CAST(revenue AS HUGEINT) * revenue) OVER win, 0) AS sq
  FROM dense
  WINDOW win AS (PARTITION BY category_name ORDER BY sale_date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING)
),
st AS (
  SELECT category_name, sale_date, revenue, CAST(s AS DOUBLE) / 28 AS mean, sqrt(CAST(28 * sq - s * s AS DOUBLE)) / 28 AS std FROM w
)
SELECT category_name, sale_date, revenue, mean, std, (revenue - mean) / std AS z
FROM st WHERE std > 0 AND abs(revenue - mean) > 3 * std

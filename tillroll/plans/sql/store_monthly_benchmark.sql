-- store_monthly_benchmark: reference result in DuckDB SQL over views named after the tables.
WITH parsed AS (
  SELECT regexp_extract(source, 'pos/([^/]+)/', 1) AS store, regexp_extract(source, '([0-9]+)[.]csv', 1) AS month,
         string_split(rtrim(value, ','), ',') AS f
  FROM pos_lines
), monthly AS (
  SELECT store, month, COUNT(DISTINCT f[2]) AS receipts, CAST(SUM(COALESCE(CASE WHEN regexp_full_match(translate(f[17], '０１２３４５６７８９', '0123456789'), '[+-]?[0-9]+') THEN TRY_CAST(translate(f[17], '０１２３４５６７８９', '0123456789') AS INTEGER) END, 0)) AS BIGINT) AS revenue
  FROM parsed WHERE len(f) >= 20 GROUP BY store, month
), located AS (
  SELECT store, MIN(f[1]) AS location FROM parsed WHERE len(f) >= 20 GROUP BY store
), peers AS (
  SELECT location, month, COUNT(*) AS peers, MEDIAN(revenue) AS median_revenue
  FROM monthly JOIN located USING (store) GROUP BY location, month
)
SELECT store, month, location, receipts, revenue, peers, median_revenue,
       1 + (SELECT COUNT(*) FROM monthly o JOIN located p USING (store)
            WHERE p.location = l.location AND o.month = m.month AND o.revenue > m.revenue) AS rank,
       CASE WHEN median_revenue <> 0 THEN revenue / median_revenue END AS ratio
FROM monthly m JOIN located l USING (store) JOIN peers USING (location, month)

-- returns_without_sale: reference result in DuckDB SQL over views named after the tables.
WITH parsed AS (
  SELECT source, byte_offset, string_split(rtrim(value, ','), ',') AS f,
         regexp_extract(source, 'pos/([^/]+)/', 1) AS store, regexp_extract(source, '([0-9]+)[.]csv', 1) AS month,
         CAST(ROW_NUMBER() OVER (PARTITION BY source ORDER BY byte_offset) AS BIGINT) AS line_no
  FROM pos_lines
), kept AS (
  SELECT *, f[14] AS jan_code, CASE WHEN regexp_full_match(translate(f[16], '０１２３４５６７８９', '0123456789'), '[+-]?[0-9]+') THEN TRY_CAST(translate(f[16], '０１２３４５６７８９', '0123456789') AS INTEGER) END AS units FROM parsed WHERE len(f) >= 20
), balanced AS (
  SELECT *, CAST(SUM(units) OVER (PARTITION BY store, jan_code ORDER BY month, line_no ROWS UNBOUNDED PRECEDING) AS BIGINT) AS balance
  FROM kept WHERE units IS NOT NULL
)
SELECT source, line_no, store, jan_code, units, balance FROM balanced WHERE units < 0 AND balance < 0

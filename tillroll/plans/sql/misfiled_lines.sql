-- misfiled_lines: reference result in DuckDB SQL over views named after the tables.
WITH numbered AS (
  SELECT source, byte_offset, value,
         CAST(ROW_NUMBER() OVER (PARTITION BY source ORDER BY byte_offset) AS BIGINT) AS line_no,
         CASE WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END AS n_fields,
         string_split(rtrim(value, ','), ',') AS f
  FROM pos_lines
),
ok AS (
  SELECT source, line_no, TRY_CAST(f[3] AS INTEGER) AS sale_year, TRY_CAST(f[4] AS INTEGER) AS sale_month,
         CAST(substr(regexp_extract(source, '([0-9]{6})\.csv$', 1), 1, 4) AS INTEGER) AS fy,
         CAST(substr(regexp_extract(source, '([0-9]{6})\.csv$', 1), 5, 2) AS INTEGER) AS fm
  FROM numbered
  WHERE n_fields >= 20 AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
)
SELECT source, line_no, sale_year, sale_month FROM ok WHERE sale_year <> fy OR sale_month <> fm

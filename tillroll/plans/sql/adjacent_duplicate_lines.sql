-- adjacent_duplicate_lines: reference result in DuckDB SQL over views named after the tables.
WITH numbered AS (
  SELECT source, byte_offset, value,
         CAST(ROW_NUMBER() OVER (PARTITION BY source ORDER BY byte_offset) AS BIGINT) AS line_no,
         CASE WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END AS n_fields,
         string_split(rtrim(value, ','), ',') AS f
  FROM pos_lines
),
prev AS (SELECT source, line_no, value, LAG(value) OVER (PARTITION BY source ORDER BY byte_offset) AS p FROM numbered)
SELECT source, line_no, value FROM prev WHERE p IS NOT NULL AND value = p

-- clean_pos_files: reference result in DuckDB SQL over views named after the tables.
WITH numbered AS (
  SELECT source, byte_offset, value,
         CAST(ROW_NUMBER() OVER (PARTITION BY source ORDER BY byte_offset) AS BIGINT) AS line_no,
         CASE WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END AS n_fields,
         string_split(rtrim(value, ','), ',') AS f
  FROM pos_lines
),
cleaned AS (
  SELECT source, line_no,
         array_to_string(list_transform(f, lambda x, i: CASE WHEN i = 13 THEN regexp_replace(x, '[\t\n\x0B\f\r \x{3000}]+', ' ', 'g') ELSE x END), ',') AS value
  FROM numbered WHERE n_fields >= 20
)
SELECT source, line_no, value FROM cleaned

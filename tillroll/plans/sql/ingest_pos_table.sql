-- ingest_pos_table: reference result in DuckDB SQL over views named after the tables.
WITH numbered AS (
  SELECT source, byte_offset, value,
         CAST(ROW_NUMBER() OVER (PARTITION BY source ORDER BY byte_offset) AS BIGINT) AS line_no,
         CASE WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END AS n_fields,
         string_split(rtrim(value, ','), ',') AS f
  FROM pos_lines
)
SELECT source, line_no,
       f[1] AS location,
       f[2] AS receipt_id,
       f[3] AS year,
       f[4] AS month,
       f[5] AS day,
       f[6] AS weekday_flag,
       f[7] AS is_holiday,
       f[8] AS hour,
       f[9] AS minute,
       f[10] AS second,
       f[11] AS buyer_sex,
       f[12] AS buyer_age,
       f[13] AS item_name,
       f[14] AS jan_code,
       CASE WHEN regexp_full_match(translate(f[15], '０１２３４５６７８９', '0123456789'), '[+-]?[0-9]+') THEN TRY_CAST(translate(f[15], '０１２３４５６７８９', '0123456789') AS INTEGER) END AS unit_price,
       CASE WHEN regexp_full_match(translate(f[16], '０１２３４５６７８９', '0123456789'), '[+-]?[0-9]+') THEN TRY_CAST(translate(f[16], '０１２３４５６７８９', '0123456789') AS INTEGER) END AS item_count,
       CASE WHEN regexp_full_match(translate(f[17], '０１２３４５６７８９', '0123456789'), '[+-]?[0-9]+') THEN TRY_CAST(translate(f[17], '０１２３４５６７８９', '0123456789') AS INTEGER) END AS total_price,
       f[18] AS maker,
       f[19] AS category_code,
       f[20] AS category_name
FROM numbered WHERE n_fields >= 20

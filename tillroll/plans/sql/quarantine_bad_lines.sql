-- quarantine_bad_lines: reference result in DuckDB SQL over views named after the tables.
WITH numbered AS (
  SELECT source, byte_offset, value,
         CAST(ROW_NUMBER() OVER (PARTITION BY source ORDER BY byte_offset) AS BIGINT) AS line_no,
         CASE WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END AS n_fields,
         string_split(rtrim(value, ','), ',') AS f
  FROM pos_lines
),
tagged AS (SELECT source, line_no, CAST(n_fields AS INTEGER) AS n_fields, CASE WHEN n_fields < 20 THEN 'short'
            WHEN n_fields > 20 THEN 'extra_fields'
            WHEN CASE WHEN regexp_full_match(translate(f[15], '０１２３４５６７８９', '0123456789'), '[+-]?[0-9]+') THEN TRY_CAST(translate(f[15], '０１２３４５６７８９', '0123456789') AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(translate(f[16], '０１２３４５６７８９', '0123456789'), '[+-]?[0-9]+') THEN TRY_CAST(translate(f[16], '０１２３４５６７８９', '0123456789') AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(translate(f[17], '０１２３４５６７８９', '0123456789'), '[+-]?[0-9]+') THEN TRY_CAST(translate(f[17], '０１２３４５６７８９', '0123456789') AS INTEGER) END IS NULL THEN 'bad_number'
            WHEN f[11] NOT IN ('1', '2') OR f[12] NOT IN ('1', '2', '3', '4') THEN 'bad_code' END AS reason FROM numbered)
SELECT * FROM tagged WHERE reason IS NOT NULL

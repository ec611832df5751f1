-- label_age_band: reference result in DuckDB SQL over views named after the tables.
SELECT receipt_id, jan_code, buyer_age,
       buyer_age || CASE buyer_age WHEN '1' THEN '子供' WHEN '2' THEN '若者' WHEN '3' THEN '大人' WHEN '4' THEN '実年' ELSE '' END AS age_label
FROM pos_records

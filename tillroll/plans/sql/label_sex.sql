-- label_sex: reference result in DuckDB SQL over views named after the tables.
SELECT receipt_id, jan_code, buyer_sex, CASE buyer_sex WHEN '1' THEN '男性' ELSE '女性' END AS sex_label
FROM pos_records WHERE buyer_sex IN ('1', '2')

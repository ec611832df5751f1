-- unlisted_code_report: reference result in DuckDB SQL over views named after the tables.
SELECT 'buyer_age' AS column_name, buyer_age AS value, COUNT(*) AS rows FROM pos_records
WHERE buyer_age IS NULL OR buyer_age NOT IN ('1', '2', '3', '4') GROUP BY buyer_age
UNION ALL
SELECT 'buyer_sex' AS column_name, buyer_sex AS value, COUNT(*) AS rows FROM pos_records
WHERE buyer_sex IS NULL OR buyer_sex NOT IN ('1', '2') GROUP BY buyer_sex

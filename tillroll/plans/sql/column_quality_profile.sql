-- column_quality_profile: reference result in DuckDB SQL over views named after the tables.
SELECT 'location' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(location) AS nulls, CAST(COUNT(*) FILTER (WHERE location = '') AS BIGINT) AS blanks, COUNT(DISTINCT location) AS distinct_values FROM pos_records
UNION ALL
SELECT 'receipt_id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(receipt_id) AS nulls, CAST(COUNT(*) FILTER (WHERE receipt_id = '') AS BIGINT) AS blanks, COUNT(DISTINCT receipt_id) AS distinct_values FROM pos_records
UNION ALL
SELECT 'year' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(year) AS nulls, CAST(COUNT(*) FILTER (WHERE year = '') AS BIGINT) AS blanks, COUNT(DISTINCT year) AS distinct_values FROM pos_records
UNION ALL
SELECT 'month' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(month) AS nulls, CAST(COUNT(*) FILTER (WHERE month = '') AS BIGINT) AS blanks, COUNT(DISTINCT month) AS distinct_values FROM pos_records
UNION ALL
SELECT 'day' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(day) AS nulls, CAST(COUNT(*) FILTER (WHERE day = '') AS BIGINT) AS blanks, COUNT(DISTINCT day) AS distinct_values FROM pos_records
UNION ALL
SELECT 'weekday_flag' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(weekday_flag) AS nulls, CAST(COUNT(*) FILTER (WHERE weekday_flag = '') AS BIGINT) AS blanks, COUNT(DISTINCT weekday_flag) AS distinct_values FROM pos_records
UNION ALL
SELECT 'is_holiday' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(is_holiday) AS nulls, CAST(COUNT(*) FILTER (WHERE is_holiday = '') AS BIGINT) AS blanks, COUNT(DISTINCT is_holiday) AS distinct_values FROM pos_records
UNION ALL
SELECT 'hour' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(hour) AS nulls, CAST(COUNT(*) FILTER (WHERE hour = '') AS BIGINT) AS blanks, COUNT(DISTINCT hour) AS distinct_values FROM pos_records
UNION ALL
SELECT 'minute' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(minute) AS nulls, CAST(COUNT(*) FILTER (WHERE minute = '') AS BIGINT) AS blanks, COUNT(DISTINCT minute) AS distinct_values FROM pos_records
UNION ALL
SELECT 'second' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(second) AS nulls, CAST(COUNT(*) FILTER (WHERE second = '') AS BIGINT) AS blanks, COUNT(DISTINCT second) AS distinct_values FROM pos_records
UNION ALL
SELECT 'buyer_sex' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(buyer_sex) AS nulls, CAST(COUNT(*) FILTER (WHERE buyer_sex = '') AS BIGINT) AS blanks, COUNT(DISTINCT buyer_sex) AS distinct_values FROM pos_records
UNION ALL
SELECT 'buyer_age' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(buyer_age) AS nulls, CAST(COUNT(*) FILTER (WHERE buyer_age = '') AS BIGINT) AS blanks, COUNT(DISTINCT buyer_age) AS distinct_values FROM pos_records
UNION ALL
SELECT 'item_name' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(item_name) AS nulls, CAST(COUNT(*) FILTER (WHERE item_name = '') AS BIGINT) AS blanks, COUNT(DISTINCT item_name) AS distinct_values FROM pos_records
UNION ALL
SELECT 'jan_code' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(jan_code) AS nulls, CAST(COUNT(*) FILTER (WHERE jan_code = '') AS BIGINT) AS blanks, COUNT(DISTINCT jan_code) AS distinct_values FROM pos_records
UNION ALL
SELECT 'unit_price' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(unit_price) AS nulls, CAST(0 AS BIGINT) AS blanks, COUNT(DISTINCT unit_price) AS distinct_values FROM pos_records
UNION ALL
SELECT 'item_count' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(item_count) AS nulls, CAST(0 AS BIGINT) AS blanks, COUNT(DISTINCT item_count) AS distinct_values FROM pos_records
UNION ALL
SELECT 'total_price' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(total_price) AS nulls, CAST(0 AS BIGINT) AS blanks, COUNT(DISTINCT total_price) AS distinct_values FROM pos_records
UNION ALL
SELECT 'maker' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(maker) AS nulls, CAST(COUNT(*) FILTER (WHERE maker = '') AS BIGINT) AS blanks, COUNT(DISTINCT maker) AS distinct_values FROM pos_records
UNION ALL
SELECT 'category_code' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(category_code) AS nulls, CAST(COUNT(*) FILTER (WHERE category_code = '') AS BIGINT) AS blanks, COUNT(DISTINCT category_code) AS distinct_values FROM pos_records
UNION ALL
SELECT 'category_name' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(category_name) AS nulls, CAST(COUNT(*) FILTER (WHERE category_name = '') AS BIGINT) AS blanks, COUNT(DISTINCT category_name) AS distinct_values FROM pos_records

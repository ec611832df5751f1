-- sales_by_holiday_flag: reference result in DuckDB SQL over views named after the tables.
SELECT category_name, is_holiday, CAST(SUM(total_price) AS BIGINT) AS total_price,
       COUNT(DISTINCT row(year, month, day)) AS days,
       CAST(SUM(total_price) AS DOUBLE) / COUNT(DISTINCT row(year, month, day)) AS revenue_per_day
FROM pos_records GROUP BY category_name, is_holiday

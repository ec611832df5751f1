-- duplicate_record_report: reference result in DuckDB SQL over views named after the tables.
SELECT location, receipt_id, year, month, day, weekday_flag, is_holiday, hour, minute, second, buyer_sex, buyer_age, item_name, jan_code, unit_price, item_count, total_price, maker, category_code, category_name, COUNT(*) AS copies FROM pos_records GROUP BY location, receipt_id, year, month, day, weekday_flag, is_holiday, hour, minute, second, buyer_sex, buyer_age, item_name, jan_code, unit_price, item_count, total_price, maker, category_code, category_name HAVING COUNT(*) >= 2

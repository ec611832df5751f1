-- barcode_name_conflicts: reference result in DuckDB SQL over views named after the tables.
SELECT jan_code, COUNT(DISTINCT item_name) AS names, list_sort(list(DISTINCT item_name)) AS name_list
FROM pos_records WHERE item_name IS NOT NULL GROUP BY jan_code HAVING COUNT(DISTINCT item_name) >= 2

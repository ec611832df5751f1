-- normalize_item_names: reference result in DuckDB SQL over views named after the tables.
SELECT receipt_id, jan_code, regexp_replace(item_name, '[\t\n\x0B\f\r \x{3000}]+', ' ', 'g') AS item_name FROM pos_records

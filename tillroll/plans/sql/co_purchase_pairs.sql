-- co_purchase_pairs: reference result in DuckDB SQL over views named after the tables.
WITH items AS (SELECT DISTINCT receipt_id, item_name FROM pos_records WHERE item_name IS NOT NULL)
SELECT a.item_name AS item_a, b.item_name AS item_b, COUNT(*) AS receipts
FROM items a JOIN items b ON a.receipt_id = b.receipt_id AND a.item_name < b.item_name
GROUP BY a.item_name, b.item_name HAVING COUNT(*) >= 5

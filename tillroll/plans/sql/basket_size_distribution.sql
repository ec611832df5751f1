-- basket_size_distribution: reference result in DuckDB SQL over views named after the tables.
SELECT lines, COUNT(*) AS receipts FROM (SELECT receipt_id, COUNT(*) AS lines FROM pos_records GROUP BY receipt_id) GROUP BY lines

-- dedupe_pos_records: reference result in DuckDB SQL over views named after the tables.
SELECT DISTINCT * FROM pos_records

-- drop_incomplete_lines: reference result in DuckDB SQL over views named after the tables.
SELECT source, byte_offset, value FROM pos_lines WHERE CASE WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END >= 20

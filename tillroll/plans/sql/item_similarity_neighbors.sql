-- item_similarity_neighbors: reference result in DuckDB SQL over views named after the tables.
WITH items AS (SELECT DISTINCT receipt_id, item_name FROM pos_records WHERE item_name IS NOT NULL),
r AS (SELECT item_name, COUNT(*) AS r FROM items GROUP BY item_name),
p AS (
  SELECT a.item_name AS item, b.item_name AS neighbor, COUNT(*) AS both_
  FROM items a JOIN items b ON a.receipt_id = b.receipt_id AND a.item_name <> b.item_name
  GROUP BY a.item_name, b.item_name
),
s AS (
  SELECT p.item, p.neighbor, p.both_ / sqrt(CAST(ra.r AS DOUBLE) * rb.r) AS similarity
  FROM p JOIN r ra ON ra.item_name = p.item JOIN r rb ON rb.item_name = p.neighbor
),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY item ORDER BY similarity DESC, neighbor) AS rank FROM s)
SELECT item, neighbor, CAST(rank AS INTEGER) AS rank, similarity FROM k WHERE rank <= 5

-- Ids in the view sales (deduplicated transactions) and in kept stock changes that no version covers at that time.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
refs AS (
  SELECT 'transactions' AS table_name, 'product_id' AS column_name, trim(product_id, w) AS missing_id, transaction_ts AS at FROM sales, ws
  UNION ALL SELECT 'transactions', 'customer_id', trim(customer_id, w), transaction_ts FROM sales, ws
  UNION ALL SELECT 'inventory', 'product_id', trim(product_id, w), last_stock_update FROM inventory, ws
  WHERE trim(inventory_id, w) <> '' AND trim(product_id, w) <> '' AND trim(store_id, w) <> '' AND stock_quantity >= 0 AND reorder_level >= 0
),
versions AS (
  SELECT 'product_id' AS column_name, trim(product_id, w) AS id, __START_AT AS s, __END_AT AS e FROM product_catalog, ws
  UNION ALL SELECT 'customer_id', trim(Id, w), __START_AT, __END_AT FROM account, ws
),
checked AS (
  SELECT r.*, EXISTS (SELECT 1 FROM versions v WHERE v.column_name = r.column_name AND v.id = r.missing_id
                      AND (r.at IS NULL OR (v.s <= r.at AND (v.e IS NULL OR v.e > r.at)))) AS covered
  FROM refs r WHERE missing_id <> ''
)
SELECT table_name, column_name, missing_id, count(*) FILTER (NOT covered) AS uncovered_rows, count(*) AS total_rows,
       (column_name, missing_id) IN (SELECT (column_name, id) FROM versions WHERE id IS NOT NULL) AS known
FROM checked GROUP BY ALL HAVING count(*) FILTER (NOT covered) > 0

-- Rows checked and violations of the sixteen quality rules, as_of 2025-01-01 12:00:00 UTC.
-- ws: the white-space characters stripped from both ends of text values.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
a AS (
  SELECT trim(Id, w) AS Id, trim(Name, w) AS Name, IsDeleted, OwnerId, CreatedDate
  FROM account, ws WHERE __END_AT IS NULL
),
p AS (
  SELECT trim(product_id, w) AS product_id, product_name, CAST(unit_price AS FLOAT) AS unit_price,
         is_active, launch_date
  FROM product_catalog, ws WHERE __END_AT IS NULL
),
i AS (
  SELECT trim(inventory_id, w) AS inventory_id, trim(product_id, w) AS product_id,
         trim(store_id, w) AS store_id, stock_quantity, reorder_level, last_stock_update
  FROM inventory, ws
),
counts AS (
  SELECT 'accounts' AS table_name, 'valid_account_id' AS rule_name, 'fail' AS action, count(*) AS rows_checked,
         count(*) FILTER (WHERE NOT coalesce(Id IS NOT NULL AND Id <> '', false)) AS violations FROM a
  UNION ALL SELECT 'accounts', 'valid_account_name', 'drop', count(*),
         count(*) FILTER (WHERE NOT coalesce(Name IS NOT NULL AND Name <> '', false)) FROM a
  UNION ALL SELECT 'accounts', 'not_deleted', 'drop', count(*),
         count(*) FILTER (WHERE NOT coalesce(IsDeleted = false, false)) FROM a
  UNION ALL SELECT 'accounts', 'has_owner', 'warn', count(*), count(*) FILTER (WHERE OwnerId IS NULL) FROM a
  UNION ALL SELECT 'accounts', 'recent_creation', 'warn', count(*),
         count(*) FILTER (WHERE NOT coalesce(CreatedDate >= TIMESTAMPTZ '2020-01-01 00:00:00+00', false)) FROM a
  UNION ALL SELECT 'product_catalog', 'valid_product_id', 'fail', count(*),
         count(*) FILTER (WHERE product_id IS NULL) FROM p
  UNION ALL SELECT 'product_catalog', 'valid_product_name', 'drop', count(*),
         count(*) FILTER (WHERE product_name IS NULL) FROM p
  UNION ALL SELECT 'product_catalog', 'valid_unit_price', 'drop', count(*),
         count(*) FILTER (WHERE NOT coalesce(unit_price > 0, false)) FROM p
  UNION ALL SELECT 'product_catalog', 'active_products', 'warn', count(*),
         count(*) FILTER (WHERE NOT coalesce(is_active = true, false)) FROM p
  UNION ALL SELECT 'product_catalog', 'recent_launch', 'warn', count(*),
         count(*) FILTER (WHERE NOT coalesce(launch_date >= DATE '2020-01-01', false)) FROM p
  UNION ALL SELECT 'inventory', 'valid_inventory_id', 'drop', count(*),
         count(*) FILTER (WHERE NOT coalesce(inventory_id IS NOT NULL AND inventory_id <> '', false)) FROM i
  UNION ALL SELECT 'inventory', 'valid_product_id', 'drop', count(*),
         count(*) FILTER (WHERE NOT coalesce(product_id IS NOT NULL AND product_id <> '', false)) FROM i
  UNION ALL SELECT 'inventory', 'valid_store_id', 'drop', count(*),
         count(*) FILTER (WHERE NOT coalesce(store_id IS NOT NULL AND store_id <> '', false)) FROM i
  UNION ALL SELECT 'inventory', 'valid_stock_quantity', 'drop', count(*),
         count(*) FILTER (WHERE NOT coalesce(stock_quantity >= 0, false)) FROM i
  UNION ALL SELECT 'inventory', 'valid_reorder_level', 'drop', count(*),
         count(*) FILTER (WHERE NOT coalesce(reorder_level >= 0, false)) FROM i
  UNION ALL SELECT 'inventory', 'recent_update', 'warn', count(*),
         count(*) FILTER (WHERE NOT coalesce(last_stock_update >= TIMESTAMPTZ '2024-01-02 00:00:00+00', false)) FROM i
)
SELECT table_name, rule_name, action, CAST(rows_checked AS BIGINT) AS rows_checked,
       CAST(violations AS BIGINT) AS violations
FROM counts

-- Inventory rows removed by the drop rules, with the names of the broken rules.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
cleaned AS (
  SELECT trim(inventory_id, w) AS inventory_id, trim(product_id, w) AS product_id,
         trim(store_id, w) AS store_id, stock_quantity, reorder_level, last_stock_update
  FROM inventory, ws
),
flagged AS (
  SELECT *, list_filter([
      CASE WHEN NOT coalesce(product_id IS NOT NULL AND product_id <> '', false) THEN 'valid_product_id' END,
      CASE WHEN NOT coalesce(reorder_level >= 0, false) THEN 'valid_reorder_level' END,
      CASE WHEN NOT coalesce(inventory_id IS NOT NULL AND inventory_id <> '', false) THEN 'valid_inventory_id' END,
      CASE WHEN NOT coalesce(stock_quantity >= 0, false) THEN 'valid_stock_quantity' END,
      CASE WHEN NOT coalesce(store_id IS NOT NULL AND store_id <> '', false) THEN 'valid_store_id' END
    ], lambda x: x IS NOT NULL) AS broken
  FROM cleaned
)
SELECT inventory_id, product_id, store_id, stock_quantity, reorder_level, last_stock_update,
       list_sort(broken) AS failed_rules
FROM flagged
WHERE len(broken) > 0

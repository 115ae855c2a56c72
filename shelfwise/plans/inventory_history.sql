-- Kept stock changes as versions: one per record and time of change, valid until the next change.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
kept AS (
  SELECT trim(inventory_id, w) AS inventory_id, trim(product_id, w) AS product_id, trim(store_id, w) AS store_id,
         stock_quantity, reorder_level, trim(warehouse_location, w) AS warehouse_location, last_stock_update
  FROM inventory, ws
  WHERE trim(inventory_id, w) <> '' AND trim(product_id, w) <> '' AND trim(store_id, w) <> '' AND stock_quantity >= 0 AND reorder_level >= 0
),
states AS (
  SELECT * FROM kept
  QUALIFY row_number() OVER (PARTITION BY inventory_id, last_stock_update
    ORDER BY stock_quantity DESC, reorder_level DESC, warehouse_location DESC NULLS LAST, product_id DESC, store_id DESC) = 1
)
SELECT * EXCLUDE (last_stock_update), last_stock_update AS __START_AT,
       lead(last_stock_update) OVER (PARTITION BY inventory_id ORDER BY last_stock_update) AS __END_AT
FROM states

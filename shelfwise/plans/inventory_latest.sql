-- Latest kept state per cleaned inventory_id (ties: stock, reorder level, location, NULL last).
WITH silver AS (
  WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
  cleaned AS (
    SELECT trim(inventory_id, w) AS inventory_id, trim(product_id, w) AS product_id,
           trim(store_id, w) AS store_id, stock_quantity, reorder_level,
           trim(warehouse_location, w) AS warehouse_location, last_stock_update
    FROM inventory, ws
  )
  SELECT inventory_id, product_id, store_id, stock_quantity, reorder_level, warehouse_location,
         last_stock_update,
         coalesce(stock_quantity <= reorder_level, false) AS needs_reorder,
         CASE WHEN stock_quantity > CAST(reorder_level AS BIGINT) * 3 THEN 'OVERSTOCKED'
              WHEN stock_quantity > 0 AND stock_quantity <= reorder_level THEN 'LOW_STOCK'
              WHEN stock_quantity = 0 THEN 'OUT_OF_STOCK'
              ELSE 'NORMAL' END AS stock_status,
         CASE WHEN stock_quantity IS NULL OR reorder_level IS NULL THEN NULL
              WHEN reorder_level <> 0
                THEN round_even(CAST(stock_quantity AS DOUBLE) / reorder_level * 100 * 100, 0) / 100
              WHEN stock_quantity > 0 THEN CAST('inf' AS DOUBLE)
              WHEN stock_quantity < 0 THEN CAST('-inf' AS DOUBLE)
         END AS stock_health_pct,
         TIMESTAMPTZ '2025-01-01 12:00:00+00' AS silver_processed_at
  FROM cleaned
  WHERE inventory_id IS NOT NULL AND inventory_id <> ''
    AND product_id IS NOT NULL AND product_id <> ''
    AND store_id IS NOT NULL AND store_id <> ''
    AND stock_quantity >= 0 AND reorder_level >= 0
),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY inventory_id
      ORDER BY last_stock_update DESC, stock_quantity DESC, reorder_level DESC,
               warehouse_location DESC NULLS LAST) AS rn
  FROM silver
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1

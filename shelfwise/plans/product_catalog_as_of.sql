-- Product versions valid at 2024-06-30 00:00:00 UTC.
SELECT * FROM product_catalog
WHERE __START_AT <= TIMESTAMPTZ '2024-06-30 00:00:00+00'
  AND (__END_AT IS NULL OR __END_AT > TIMESTAMPTZ '2024-06-30 00:00:00+00')

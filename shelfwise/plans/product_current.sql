-- Current product versions without the validity columns.
SELECT * EXCLUDE (__START_AT, __END_AT) FROM product_catalog WHERE __END_AT IS NULL

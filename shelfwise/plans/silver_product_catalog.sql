-- Silver product rows kept by the drop rules, as_of 2025-01-01 12:00:00 UTC.
-- Title case: in each run of cased letters the first is upper-cased and the rest lower-cased.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
cleaned AS (
  SELECT trim(product_id, w) AS product_id,
         array_to_string(list_transform(regexp_extract_all(trim(product_name, w), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda p: upper(p[1]) || lower(p[2:])), '') AS product_name,
         upper(trim(category, w)) AS category,
         array_to_string(list_transform(regexp_extract_all(trim(subcategory, w), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda p: upper(p[1]) || lower(p[2:])), '') AS subcategory,
         array_to_string(list_transform(regexp_extract_all(trim(brand, w), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda p: upper(p[1]) || lower(p[2:])), '') AS brand,
         CAST(unit_price AS FLOAT) AS unit_price,
         CASE WHEN unit_price >= 200 THEN 'Luxury' WHEN unit_price >= 50 THEN 'Premium'
              WHEN unit_price < 10 THEN 'Budget' ELSE 'Standard' END AS price_tier,
         array_to_string(list_transform(regexp_extract_all(trim(supplier_name, w), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda p: upper(p[1]) || lower(p[2:])), '') AS supplier_name,
         launch_date,
         CAST(DATE '2025-01-01' - launch_date AS INTEGER) AS days_since_launch,
         is_active, updated_at,
         TIMESTAMPTZ '2025-01-01 12:00:00+00' AS silver_processed_at
  FROM product_catalog, ws
  WHERE __END_AT IS NULL
)
SELECT * FROM cleaned WHERE product_name IS NOT NULL AND unit_price > 0

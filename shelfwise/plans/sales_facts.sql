-- Every row of the view sales (deduplicated transactions) with its product and customer at the time of sale.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
products AS (
  SELECT trim(product_id, w) AS key, product_id AS raw, __START_AT AS s, __END_AT AS e, array_to_string(list_transform(regexp_extract_all(trim(product_name, w), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda p: upper(p[1]) || lower(p[2:])), '') AS product_name,
         upper(trim(category, w)) AS category, array_to_string(list_transform(regexp_extract_all(trim(subcategory, w), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda p: upper(p[1]) || lower(p[2:])), '') AS subcategory, array_to_string(list_transform(regexp_extract_all(trim(brand, w), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda p: upper(p[1]) || lower(p[2:])), '') AS brand, unit_price AS list_price,
         CASE WHEN unit_price >= 200 THEN 'Luxury' WHEN unit_price >= 50 THEN 'Premium' WHEN unit_price < 10 THEN 'Budget' ELSE 'Standard' END AS price_tier
  FROM product_catalog, ws
),
parsed AS (
  SELECT trim(Id, w) AS key, Id AS raw, __START_AT AS s, __END_AT AS e, trim(Industry, w) AS industry,
         CASE WHEN regexp_matches(trim(AnnualRevenue, w), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(AnnualRevenue, w) AS DOUBLE) END AS revenue,
         CASE WHEN regexp_matches(trim(NumberOfEmployees, w), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(NumberOfEmployees, w) AS DOUBLE) END AS heads
  FROM account, ws
),
customers AS (
  SELECT key, raw, s, e, industry,
         CASE WHEN revenue >= 1e8 OR (heads = floor(heads) AND heads BETWEEN 5000 AND 2147483647) THEN 'Enterprise'
              WHEN revenue >= 1e7 OR (heads = floor(heads) AND heads BETWEEN 500 AND 2147483647) THEN 'Large'
              WHEN revenue >= 1e6 OR (heads = floor(heads) AND heads BETWEEN 50 AND 2147483647) THEN 'Medium' ELSE 'Small' END AS account_tier
  FROM parsed
),
with_product AS (
  SELECT sales.*, p.* EXCLUDE (key, raw, s, e) FROM sales CROSS JOIN ws
  LEFT JOIN products p ON trim(sales.product_id, w) = p.key AND p.s <= transaction_ts AND (p.e IS NULL OR p.e > transaction_ts)
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY p.s DESC NULLS LAST, p.raw DESC, p.product_name DESC NULLS LAST, p.category DESC NULLS LAST, p.subcategory DESC NULLS LAST, p.brand DESC NULLS LAST, p.list_price DESC NULLS LAST, p.price_tier DESC NULLS LAST) = 1
)
SELECT transaction_id, transaction_ts, store_id, customer_id, product_id, quantity, unit_price, discount_pct, amount, payment_method, channel,
       product_name, category, subcategory, brand, list_price, price_tier, industry, account_tier
FROM with_product CROSS JOIN ws
LEFT JOIN customers c ON trim(customer_id, w) = c.key AND c.s <= transaction_ts AND (c.e IS NULL OR c.e > transaction_ts)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY c.s DESC NULLS LAST, c.raw DESC, c.industry DESC NULLS LAST, c.account_tier DESC NULLS LAST) = 1

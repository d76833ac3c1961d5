-- Products listed at both sites whose code, name or conversion differ.
SELECT a.product_id, a.product_code AS code_a, b.product_code AS code_b,
       a.product_name AS name_a, b.product_name AS name_b,
       a.unit_conversion AS conversion_a, b.unit_conversion AS conversion_b
FROM product_catalog a
JOIN product_catalog b ON a.product_id = b.product_id AND a.site_id = 'A' AND b.site_id = 'B'
WHERE a.product_code IS DISTINCT FROM b.product_code
   OR a.product_name IS DISTINCT FROM b.product_name
   OR a.unit_conversion IS DISTINCT FROM b.unit_conversion

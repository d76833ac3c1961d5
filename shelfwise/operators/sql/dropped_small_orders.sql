-- Fitted orders of fewer than 3 units, one row per units_needed row and catalog row of its product.
SELECT u.product_id, u.need, f.pack_count, f.pack_name, f.pack_size
FROM units_needed u
JOIN fit_packs f ON f.product_id = u.product_id AND f.need = u.need
LEFT JOIN stock_extract st ON st.product_id = u.product_id
WHERE f.pack_count * f.pack_size < 3

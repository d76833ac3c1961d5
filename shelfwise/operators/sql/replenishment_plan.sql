-- The purchase suggestion report.
SELECT u.product_id, st.product_code, st.product_name,
       u.stock AS current_stock,
       CAST(CEIL(u.safety) AS BIGINT) AS min_stock,
       CAST(CEIL(u.expected_demand) AS BIGINT) AS expected_demand,
       f.pack_count AS suggested_purchase,
       f.pack_name AS packaging,
       COALESCE(substring(o.best_supplier, 1, 25), 'UNKNOWN') AS best_supplier,
       o.pack_cost AS best_cost,
       o.total_cost AS est_total_cost
FROM units_needed u
JOIN fit_packs f ON f.product_id = u.product_id AND f.need = u.need
JOIN order_cost o ON o.product_id = u.product_id AND o.need = u.need
LEFT JOIN stock_extract st ON st.product_id = u.product_id
WHERE f.pack_count * f.pack_size >= 3

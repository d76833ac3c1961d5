-- Ledger rows with the catalog row of their own site.
SELECT m.movement_id, m.site_id, m.warehouse_id, m.product_id, c.product_code, c.product_name,
       c.unit_conversion, c.voided AS product_voided, m.moved_at, m.quantity, m.outflow, m.voided
FROM stock_ledger m
JOIN product_catalog c ON c.product_id = m.product_id AND c.site_id = m.site_id

-- Supplier invoice lines with header, known supplier and a product listed at site A.
SELECT l.invoice_id, h.issued_at, h.voided, h.supplier_id, c.supplier_name, l.product_id, l.quantity, l.amount
FROM purchase_lines l
JOIN purchase_invoices h ON h.invoice_id = l.invoice_id
JOIN creditors c ON c.supplier_id = h.supplier_id
WHERE l.product_id IN (SELECT product_id FROM product_catalog WHERE site_id = 'A')

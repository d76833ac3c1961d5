-- Invoice lines with a header and a product listed at site A.
SELECT l.line_id, l.invoice_id, l.product_id, h.issued_at, h.voided, l.quantity, l.amount
FROM invoice_lines l
JOIN sales_invoices h ON h.invoice_id = l.invoice_id
WHERE l.product_id IN (SELECT product_id FROM product_catalog WHERE site_id = 'A')

-- Distinct valid purchase lines since 2023-01-01 with full supplier names.
SELECT DISTINCT CAST(h.issued_at AS DATE) AS purchase_date,
       CASE WHEN length(l.product_id) < 10 THEN lpad(l.product_id, 10, '0') ELSE l.product_id END AS product_id,
       c.supplier_name,
       l.quantity AS quantity_purchased,
       l.amount AS total_amount
FROM purchase_lines l
JOIN purchase_invoices h ON h.invoice_id = l.invoice_id
JOIN creditors c ON c.supplier_id = h.supplier_id
WHERE h.voided = 0 AND h.issued_at >= TIMESTAMP '2023-01-01 00:00:00'
  AND l.product_id IN (SELECT product_id FROM product_catalog WHERE site_id = 'A')

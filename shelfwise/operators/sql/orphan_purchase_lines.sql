-- Supplier invoice lines lost by the purchase join, with the first reason.
SELECT l.invoice_id, l.product_id, l.quantity, l.amount,
       CASE WHEN h.invoice_id IS NULL THEN 'no_invoice'
            WHEN c.supplier_id IS NULL THEN 'no_supplier'
            ELSE 'no_product' END AS reason
FROM purchase_lines l
LEFT JOIN purchase_invoices h ON h.invoice_id = l.invoice_id
LEFT JOIN creditors c ON c.supplier_id = h.supplier_id
WHERE h.invoice_id IS NULL OR c.supplier_id IS NULL
   OR l.product_id NOT IN (SELECT product_id FROM product_catalog WHERE site_id = 'A')

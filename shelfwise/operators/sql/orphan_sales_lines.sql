-- Invoice lines without a header, or without a product listed at site A.
SELECT line_id, invoice_id, product_id,
       CASE WHEN invoice_id NOT IN (SELECT invoice_id FROM sales_invoices) THEN 'no_invoice'
            ELSE 'no_product' END AS reason
FROM invoice_lines
WHERE invoice_id NOT IN (SELECT invoice_id FROM sales_invoices)
   OR product_id NOT IN (SELECT product_id FROM product_catalog WHERE site_id = 'A')

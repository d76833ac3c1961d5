-- Daily quantity and amount per product from valid invoices of products listed at site A.
SELECT CASE WHEN length(l.product_id) < 10 THEN lpad(l.product_id, 10, '0') ELSE l.product_id END AS product_id,
       CAST(h.issued_at AS DATE) AS sale_date,
       SUM(l.quantity) AS quantity,
       SUM(l.amount) AS total_amount
FROM invoice_lines l
JOIN sales_invoices h ON h.invoice_id = l.invoice_id
WHERE h.voided = 0 AND h.issued_at IS NOT NULL
  AND l.product_id IN (SELECT product_id FROM product_catalog WHERE site_id = 'A')
GROUP BY 1, 2
HAVING SUM(l.quantity) IS NOT NULL AND SUM(l.amount) IS NOT NULL

-- One past order plan and what it left short or over in the week after it.
WITH sold AS (
    SELECT product_id, SUM(quantity) AS sold FROM every_sale
    WHERE sale_date > @origin@ AND sale_date <= @origin@ + @coverage_days@
    GROUP BY product_id
),
ordered AS (
    SELECT u.product_id, u.stock, u.need,
           CASE WHEN f.pack_count * f.pack_size >= 3 THEN f.pack_count * f.pack_size ELSE 0 END AS ordered,
           COALESCE(s.sold, 0) AS sold
    FROM units_needed u
    JOIN fit_packs f ON f.product_id = u.product_id AND f.need = u.need
    LEFT JOIN sold s ON s.product_id = u.product_id
)
SELECT @origin@ AS origin, *,
       ROUND(GREATEST(sold - (stock + ordered), 0), 6) AS shortage,
       ROUND(GREATEST(stock + ordered - sold, 0), 6) AS leftover
FROM ordered

-- Units to buy for the coverage days of demand plus safety stock, net of stock.
WITH joined AS (
    SELECT f.product_id,
           COALESCE(f.forecast, 0.0) * @coverage_days@ AS expected_demand,
           COALESCE(s.min_stock, 0.0) AS safety,
           COALESCE(st.current_stock, 0.0) AS stock
    FROM demand_forecast f
    LEFT JOIN stock_extract st ON st.product_id = f.product_id
    LEFT JOIN safety_stock s ON s.product_id = f.product_id
)
SELECT product_id, expected_demand, safety, stock,
       CAST(CASE WHEN (expected_demand + safety) - stock > 0
                 THEN CEIL((expected_demand + safety) - stock) ELSE 0 END AS BIGINT) AS need
FROM joined

-- Per product, the method with the lowest mean absolute backtest error; ties in method order.
WITH scored AS (
    SELECT product_id, method, AVG(abs_error) AS mean_abs_error, COUNT(*) AS origins,
           CASE method WHEN 'mean' THEN 1 WHEN 'rolling' THEN 2 WHEN 'weighted' THEN 3 ELSE 4 END AS rank_
    FROM forecast_backtest
    WHERE abs_error IS NOT NULL
    GROUP BY product_id, method
)
SELECT product_id, method, mean_abs_error, origins
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY ROUND(mean_abs_error, 9), rank_) AS rn FROM scored
) WHERE rn = 1

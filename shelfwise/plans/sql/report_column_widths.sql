-- Display width of each of the ten report columns: longest text or name, plus 2.
SELECT 'product_code' AS column_name, CAST(GREATEST(12, COALESCE(MAX(length(product_code)), 0)) + 2 AS BIGINT) AS width FROM replenishment_plan
UNION ALL SELECT 'product_name', CAST(GREATEST(12, COALESCE(MAX(length(product_name)), 0)) + 2 AS BIGINT) FROM replenishment_plan
UNION ALL SELECT 'current_stock', CAST(GREATEST(13, COALESCE(MAX(length(CAST(current_stock AS VARCHAR))), 0)) + 2 AS BIGINT) FROM replenishment_plan
UNION ALL SELECT 'min_stock', CAST(GREATEST(9, COALESCE(MAX(length(CAST(min_stock AS VARCHAR))), 0)) + 2 AS BIGINT) FROM replenishment_plan
UNION ALL SELECT 'expected_demand', CAST(GREATEST(15, COALESCE(MAX(length(CAST(expected_demand AS VARCHAR))), 0)) + 2 AS BIGINT) FROM replenishment_plan
UNION ALL SELECT 'suggested_purchase', CAST(GREATEST(18, COALESCE(MAX(length(CAST(suggested_purchase AS VARCHAR))), 0)) + 2 AS BIGINT) FROM replenishment_plan
UNION ALL SELECT 'packaging', CAST(GREATEST(9, COALESCE(MAX(length(packaging)), 0)) + 2 AS BIGINT) FROM replenishment_plan
UNION ALL SELECT 'best_supplier', CAST(GREATEST(13, COALESCE(MAX(length(best_supplier)), 0)) + 2 AS BIGINT) FROM replenishment_plan
UNION ALL SELECT 'best_cost', CAST(GREATEST(9, COALESCE(MAX(length(CAST(best_cost AS VARCHAR))), 0)) + 2 AS BIGINT) FROM replenishment_plan
UNION ALL SELECT 'est_total_cost', CAST(GREATEST(14, COALESCE(MAX(length(CAST(est_total_cost AS VARCHAR))), 0)) + 2 AS BIGINT) FROM replenishment_plan

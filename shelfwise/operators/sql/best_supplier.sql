-- Each product's supplier: cheapest current price, else latest purchase.
SELECT product_id, best_supplier, best_cost FROM recent_best_supplier
UNION ALL
SELECT product_id, best_supplier, best_cost FROM fallback_supplier

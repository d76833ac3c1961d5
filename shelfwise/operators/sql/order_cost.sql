-- Cost per pack and order total, rounded to cents half to even.
WITH priced AS (
    SELECT f.product_id, f.need, f.pack_count, f.pack_size, b.best_supplier,
           round_even((b.best_cost * f.pack_size) * 100, 0) / 100 AS pack_cost
    FROM fit_packs f
    LEFT JOIN best_supplier b ON b.product_id = f.product_id
)
SELECT product_id, need, pack_count, pack_size, best_supplier, pack_cost,
       round_even((pack_cost * pack_count) * 100, 0) / 100 AS total_cost
FROM priced

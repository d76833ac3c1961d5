SELECT best_supplier, count(*) AS lines, count(*) - count(est_total_cost) AS unpriced_lines,
  sum(est_total_cost) AS total_cost
FROM replenishment_plan GROUP BY best_supplier

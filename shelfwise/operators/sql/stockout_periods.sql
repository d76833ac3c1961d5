-- The closing balance of every single day, and the unbroken runs of days at 0 or less.
WITH daily AS (
  SELECT site_id, warehouse_id, product_id, CAST(moved_at AS DATE) AS day,
    coalesce(sum(CASE WHEN outflow = 1 THEN -1 ELSE 1 END
      * round(CAST(CAST(quantity AS VARCHAR) AS DECIMAL(28, 10)), 2)), 0) AS moved
  FROM stock_ledger WHERE voided = 0 AND moved_at IS NOT NULL GROUP BY ALL
), spans AS (
  SELECT site_id, warehouse_id, product_id, min(day) AS first_day, (SELECT max(day) FROM daily) AS end_day
  FROM daily GROUP BY ALL
), every_day AS (
  SELECT site_id, warehouse_id, product_id, 0 AS moved,
    CAST(unnest(generate_series(first_day, end_day, INTERVAL 1 DAY)) AS DATE) AS day
  FROM spans
), closing AS (
  SELECT site_id, warehouse_id, product_id, day,
    sum(sum(moved)) OVER (PARTITION BY site_id, warehouse_id, product_id ORDER BY day) AS balance
  FROM (SELECT * FROM every_day UNION ALL BY NAME SELECT * FROM daily) AS moves
  GROUP BY site_id, warehouse_id, product_id, day
), short AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY site_id, warehouse_id, product_id ORDER BY day) AS INTEGER) AS run
  FROM closing WHERE balance <= 0
)
SELECT site_id, warehouse_id, product_id, min(day) AS first_date, max(day) AS last_date, count(*) AS days,
  CAST(min(balance) AS DOUBLE) AS lowest_balance, max(day) = (SELECT max(day) FROM daily) AS ongoing
FROM short GROUP BY site_id, warehouse_id, product_id, run

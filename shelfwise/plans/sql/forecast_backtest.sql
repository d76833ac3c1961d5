-- Four forecasts at each of 8 weekly origins before the latest sale, against the next 7 days sold.
WITH latest AS (SELECT MAX(sale_date) AS a FROM sales_extract),
daily AS (SELECT product_id, sale_date, SUM(quantity) AS y FROM sales_extract GROUP BY product_id, sale_date),
origins AS (
    SELECT CAST(a - CAST(7 * j AS INTEGER) AS DATE) AS origin,
           (SELECT MAX(sale_date) FROM daily WHERE sale_date <= CAST(a - CAST(7 * j AS INTEGER) AS DATE)) AS anchor
    FROM latest, range(1, 9) AS r(j)
),
history AS (
    SELECT o.origin, d.product_id, d.sale_date, d.y
    FROM origins o JOIN daily d ON d.sale_date >= o.anchor - @days@ AND d.sale_date <= o.origin
),
positioned AS (
    SELECT origin, product_id, y,
           ROW_NUMBER() OVER (PARTITION BY origin, product_id ORDER BY sale_date) - 1 AS x,
           COUNT(*) OVER (PARTITION BY origin, product_id) AS n
    FROM history
),
stats AS (
    SELECT origin, product_id, MAX(n) AS n, AVG(y) AS mean_y,
           AVG(CASE WHEN x >= n - 7 THEN y END) AS last_mean,
           SUM(CASE WHEN x >= n - LEAST(n, 7) THEN (x - (n - LEAST(n, 7)) + 1) * y END) AS weighted_sum,
           SUM(x * y) AS sum_xy, SUM(y) AS sum_y, MAX(CASE WHEN x = 0 THEN y END) AS first_y
    FROM positioned GROUP BY origin, product_id
),
methods AS (
    SELECT origin, product_id, 'mean' AS method, mean_y AS f FROM stats
    UNION ALL SELECT origin, product_id, 'rolling', CASE WHEN n >= 7 THEN last_mean END FROM stats
    UNION ALL SELECT origin, product_id, 'weighted', weighted_sum / (LEAST(n, 7) * (LEAST(n, 7) + 1) / 2.0) FROM stats
    UNION ALL SELECT origin, product_id, 'trend',
        CASE WHEN n = 1 THEN first_y ELSE (6 * sum_xy - 2 * (n - 1) * sum_y) / CAST(n * (n - 1) AS DOUBLE) END FROM stats
),
actuals AS (
    SELECT o.origin, d.product_id, SUM(d.y) AS actual
    FROM origins o JOIN daily d ON d.sale_date > o.origin AND d.sale_date <= o.origin + 7
    GROUP BY o.origin, d.product_id
)
SELECT m.origin, m.method, m.product_id,
       CASE WHEN m.f < 0 THEN 0.0 ELSE m.f END AS forecast,
       CASE WHEN m.f < 0 THEN 0.0 ELSE m.f END * 7 AS expected,
       COALESCE(a.actual, 0.0) AS actual,
       ABS(CASE WHEN m.f < 0 THEN 0.0 ELSE m.f END * 7 - COALESCE(a.actual, 0.0)) AS abs_error
FROM methods m
LEFT JOIN actuals a ON a.origin = m.origin AND a.product_id = m.product_id

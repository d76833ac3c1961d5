-- The four forecasts per product over the trailing @days@ days, window 7.
WITH anchor AS (SELECT MAX(sale_date) AS a FROM sales_extract),
daily AS (
    SELECT product_id, sale_date, SUM(quantity) AS y
    FROM sales_extract, anchor
    WHERE sale_date >= a - @days@ AND sale_date <= a
    GROUP BY product_id, sale_date
),
positioned AS (
    SELECT product_id, sale_date, y,
           ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY sale_date) - 1 AS x,
           COUNT(*) OVER (PARTITION BY product_id) AS n
    FROM daily
),
stats AS (
    SELECT product_id, MAX(n) AS n,
           AVG(y) AS mean_y,
           AVG(CASE WHEN x >= n - 7 THEN y END) AS last_mean,
           SUM(CASE WHEN x >= n - LEAST(n, 7) THEN (x - (n - LEAST(n, 7)) + 1) * y END) AS weighted_sum,
           SUM(x * y) AS sum_xy,
           SUM(y) AS sum_y,
           MAX(CASE WHEN x = 0 THEN y END) AS first_y
    FROM positioned
    GROUP BY product_id
),
methods AS (
    SELECT product_id,
           mean_y AS f_mean,
           CASE WHEN n >= 7 THEN last_mean END AS f_rolling,
           weighted_sum / (LEAST(n, 7) * (LEAST(n, 7) + 1) / 2.0) AS f_weighted,
           CASE WHEN n = 1 THEN first_y
                ELSE (6 * sum_xy - 2 * (n - 1) * sum_y) / CAST(n * (n - 1) AS DOUBLE) END AS f_trend
    FROM stats
)
SELECT product_id,
       CASE WHEN f_mean < 0 THEN 0.0 ELSE f_mean END AS forecast_mean,
       CASE WHEN f_rolling < 0 THEN 0.0 ELSE f_rolling END AS forecast_rolling,
       CASE WHEN f_weighted < 0 THEN 0.0 ELSE f_weighted END AS forecast_weighted,
       CASE WHEN f_trend < 0 THEN 0.0 ELSE f_trend END AS forecast_trend
FROM methods

-- Every sales feed line split on ';' and checked, with the first failing check.
WITH split AS (
    SELECT file_name, line_no, line, string_split(line, ';') AS p FROM sales_feed
),
fields AS (
    SELECT file_name, line_no, line, len(p) AS n,
           p[1] AS f_date, p[2] AS f_product, p[3] AS f_quantity, p[4] AS f_amount
    FROM split
),
typed AS (
    SELECT *,
           CASE WHEN regexp_matches(f_date, '^\d{1,2}/\d{1,2}/\d{4}$') THEN TRY_CAST(
               regexp_extract(f_date, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3) || '-' ||
               lpad(regexp_extract(f_date, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2), 2, '0') || '-' ||
               lpad(regexp_extract(f_date, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1), 2, '0') AS DATE) END AS sale_date,
           CASE WHEN NOT (contains(f_quantity, '.') AND contains(f_quantity, ','))
                 AND regexp_matches(replace(f_quantity, ',', '.'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
                THEN TRY_CAST(trim(replace(f_quantity, ',', '.')) AS DOUBLE) END AS quantity,
           CASE WHEN NOT (contains(f_amount, '.') AND contains(f_amount, ','))
                 AND regexp_matches(replace(f_amount, ',', '.'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
                THEN TRY_CAST(trim(replace(f_amount, ',', '.')) AS DOUBLE) END AS total_amount
    FROM fields
)
SELECT file_name, line_no, line, sale_date,
       CASE WHEN length(f_product) < 10 THEN lpad(f_product, 10, '0') ELSE f_product END AS product_id,
       quantity, total_amount,
       CASE WHEN n <> 4 THEN 'fields'
            WHEN sale_date IS NULL THEN 'date'
            WHEN trim(f_product) = '' THEN 'product'
            WHEN quantity IS NULL THEN 'quantity'
            WHEN total_amount IS NULL THEN 'amount' END AS reason
FROM typed

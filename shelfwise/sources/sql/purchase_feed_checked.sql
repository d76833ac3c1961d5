-- Every purchase feed line split on ';' and checked; dates in four day-first forms.
WITH split AS (
    SELECT file_name, line_no, line, string_split(line, ';') AS p FROM purchase_feed
),
fields AS (
    SELECT file_name, line_no, line, len(p) AS n,
           p[1] AS f_date, p[2] AS f_product, p[3] AS f_supplier, p[4] AS f_quantity, p[5] AS f_amount
    FROM split
),
typed AS (
    SELECT *,
           CASE WHEN regexp_matches(f_date, '^\d{1,2}/\d{1,2}/\d{4}( ([01]?\d|2[0-3]):[0-5]\d)?$')
                  OR regexp_matches(f_date, '^\d{1,2}-\d{1,2}-\d{4}( ([01]?\d|2[0-3]):[0-5]\d)?$')
                  OR regexp_matches(f_date, '^\d{1,2}\.\d{1,2}\.\d{4}( ([01]?\d|2[0-3]):[0-5]\d)?$')
                THEN TRY_CAST(
                    regexp_extract(f_date, '^(\d{1,2})[/.-](\d{1,2})[/.-](\d{4})', 3) || '-' ||
                    lpad(regexp_extract(f_date, '^(\d{1,2})[/.-](\d{1,2})[/.-](\d{4})', 2), 2, '0') || '-' ||
                    lpad(regexp_extract(f_date, '^(\d{1,2})[/.-](\d{1,2})[/.-](\d{4})', 1), 2, '0') AS DATE)
                WHEN regexp_matches(f_date, '^\d{4}-\d{1,2}-\d{1,2}( ([01]?\d|2[0-3]):[0-5]\d)?$')
                THEN TRY_CAST(
                    regexp_extract(f_date, '^(\d{4})-(\d{1,2})-(\d{1,2})', 1) || '-' ||
                    lpad(regexp_extract(f_date, '^(\d{4})-(\d{1,2})-(\d{1,2})', 2), 2, '0') || '-' ||
                    lpad(regexp_extract(f_date, '^(\d{4})-(\d{1,2})-(\d{1,2})', 3), 2, '0') AS DATE)
           END AS purchase_date,
           trim(f_quantity) = '' OR trim(f_quantity) IN ('NULL', 'NA', 'nan') AS quantity_missing,
           trim(f_amount) = '' OR trim(f_amount) IN ('NULL', 'NA', 'nan') AS amount_missing,
           CASE WHEN NOT (contains(f_quantity, '.') AND contains(f_quantity, ','))
                 AND regexp_matches(replace(f_quantity, ',', '.'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
                THEN TRY_CAST(trim(replace(f_quantity, ',', '.')) AS DOUBLE) END AS quantity_number,
           CASE WHEN NOT (contains(f_amount, '.') AND contains(f_amount, ','))
                 AND regexp_matches(replace(f_amount, ',', '.'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
                THEN TRY_CAST(trim(replace(f_amount, ',', '.')) AS DOUBLE) END AS amount_number
    FROM fields
)
SELECT file_name, line_no, line, purchase_date,
       CASE WHEN f_product = '' THEN NULL
            WHEN length(f_product) < 10 THEN lpad(f_product, 10, '0') ELSE f_product END AS product_id,
       CASE WHEN f_supplier = '' THEN NULL ELSE f_supplier END AS supplier_name,
       CASE WHEN quantity_missing THEN NULL ELSE quantity_number END AS quantity_purchased,
       CASE WHEN amount_missing THEN NULL ELSE amount_number END AS total_amount,
       CASE WHEN n <> 5 THEN 'fields'
            WHEN NOT quantity_missing AND quantity_number IS NULL THEN 'quantity'
            WHEN NOT amount_missing AND amount_number IS NULL THEN 'amount' END AS reason
FROM typed

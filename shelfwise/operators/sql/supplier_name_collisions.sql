-- Short supplier names shared by at least two distinct full names.
SELECT substring(supplier_name, 1, 25) AS short_name,
       COUNT(DISTINCT supplier_name) AS names,
       COUNT(DISTINCT supplier_id) AS suppliers
FROM creditors
WHERE supplier_name IS NOT NULL
GROUP BY 1
HAVING COUNT(DISTINCT supplier_name) >= 2

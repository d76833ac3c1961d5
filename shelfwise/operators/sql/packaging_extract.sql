-- Pack rows renamed for planning, ids padded, nothing filtered.
SELECT CASE WHEN length(product_id) < 10 THEN lpad(product_id, 10, '0') ELSE product_id END AS product_id,
       pack_name AS name, pack_size AS unit_conversion
FROM pack_sizes

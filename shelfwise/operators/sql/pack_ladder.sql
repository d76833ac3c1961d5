-- Each product's usable packs sorted by size, then name with NULL first.
SELECT product_id,
       list(struct_pack(size := unit_conversion, name := name) ORDER BY unit_conversion, name ASC NULLS FIRST) AS packs
FROM usable_packs
GROUP BY product_id

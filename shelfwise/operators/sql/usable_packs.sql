-- Packs with a positive size whose name does not contain 'neg' in any case.
SELECT product_id, name, unit_conversion
FROM packaging_extract
WHERE unit_conversion > 0 AND (name IS NULL OR NOT contains(lower(name), 'neg'))

-- One fitted pack order per distinct (product, need).
WITH ladder AS (
    SELECT product_id, unit_conversion AS size, name,
           ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY unit_conversion, name ASC NULLS FIRST) AS pos
    FROM usable_packs
),
pairs AS (SELECT DISTINCT product_id, need FROM units_needed),
located AS (
    SELECT p.product_id, p.need,
           (SELECT COUNT(*) FROM ladder l WHERE l.product_id = p.product_id) AS packs,
           (SELECT MIN(pos) FROM ladder l WHERE l.product_id = p.product_id AND l.size = p.need) AS equal_pos,
           (SELECT MAX(pos) FROM ladder l WHERE l.product_id = p.product_id AND l.size < p.need) AS below_pos
    FROM pairs p
),
chosen AS (
    SELECT product_id, need,
           CASE WHEN packs = 0 OR need <= 0 THEN NULL
                WHEN equal_pos IS NOT NULL THEN equal_pos
                WHEN below_pos IS NULL THEN 1
                ELSE below_pos END AS pos,
           equal_pos IS NULL AND below_pos IS NOT NULL AS rounded
    FROM located
)
SELECT c.product_id, c.need,
       CAST(CASE WHEN c.pos IS NULL THEN c.need
                 WHEN c.rounded THEN round_even(c.need / l.size, 0)
                 ELSE 1 END AS BIGINT) AS pack_count,
       CASE WHEN c.pos IS NULL THEN 'UND' ELSE l.name END AS pack_name,
       CASE WHEN c.pos IS NULL THEN 1.0 ELSE l.size END AS pack_size
FROM chosen c
LEFT JOIN ladder l ON l.product_id = c.product_id AND l.pos = c.pos

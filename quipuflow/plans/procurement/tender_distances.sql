-- uses: tender_features
-- By brute force, which suits only small tables.
WITH points AS (
    SELECT tender_id, [z_amount, z_bidders, z_days, z_size, z_share, z_direct] AS point FROM tender_features
)
SELECT a.tender_id AS tender_a, b.tender_id AS tender_b, list_distance(a.point, b.point) AS distance
FROM points a, points b

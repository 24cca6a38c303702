-- uses: tender_distances
WITH RECURSIVE neighbours AS (
    SELECT radius_tenths, tender_a, tender_b
    FROM tender_distances JOIN (VALUES (5), (10), (13), (15)) radii(radius_tenths) ON distance <= radius_tenths / 10
), density AS (
    SELECT radius_tenths, tender_a AS tender_id, count(*) >= 5 AS is_core FROM neighbours GROUP BY ALL
), core_links AS (
    SELECT n.* FROM neighbours n
    JOIN density a ON a.radius_tenths = n.radius_tenths AND a.tender_id = tender_a AND a.is_core
    JOIN density b ON b.radius_tenths = n.radius_tenths AND b.tender_id = tender_b AND b.is_core
), reached(radius_tenths, origin, tender_id) AS (
    SELECT radius_tenths, tender_a, tender_a FROM core_links GROUP BY ALL HAVING min(tender_b) = tender_a
    UNION
    SELECT r.radius_tenths, origin, tender_b
    FROM reached r JOIN core_links l ON l.radius_tenths = r.radius_tenths AND tender_a = r.tender_id
    WHERE tender_b > origin
), core_clusters AS (
    SELECT radius_tenths, tender_id AS tender_b,
           dense_rank() OVER (PARTITION BY radius_tenths ORDER BY min(origin)) - 1 AS cluster_no
    FROM reached GROUP BY radius_tenths, tender_id
)
SELECT radius_tenths, tender_a AS tender_id, count(*) >= 5 AS is_core, coalesce(min(cluster_no), -1)::INT AS cluster_no
FROM neighbours LEFT JOIN core_clusters USING (radius_tenths, tender_b) GROUP BY radius_tenths, tender_a

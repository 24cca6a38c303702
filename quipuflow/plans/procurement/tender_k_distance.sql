-- uses: tender_distances
SELECT tender_id, k_distance, row_number() OVER (ORDER BY round(k_distance, 9), tender_id) AS curve_no
FROM (SELECT tender_a AS tender_id, min(distance, 5)[5] AS k_distance FROM tender_distances GROUP BY tender_a)
WHERE k_distance IS NOT NULL

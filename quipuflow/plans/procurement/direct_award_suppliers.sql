SELECT supplier_code, count(*) AS awards, count(*) FILTER (contains(modality, 'Trato Directo')) AS direct_awards,
       direct_awards / awards AS direct_rate, count(*) FILTER (bidders = 1) AS single_bidder_awards,
       coalesce(sum(amount) FILTER (isfinite(amount) AND amount >= 0), 0) AS total_amount
FROM tenders WHERE supplier_code IS NOT NULL GROUP BY supplier_code HAVING 5 * direct_awards > 4 * awards

SELECT f.firm_id IS NOT NULL AS is_listed, coalesce(sector, 'DESCONOCIDO') AS sector,
       count(DISTINCT r.firm_id) AS firm_count, count(*) AS day_count, count(*) FILTER (isfinite(ri)) AS return_count,
       avg(ri) FILTER (isfinite(ri)) AS mean_return, median(ri) FILTER (isfinite(ri)) AS median_return
FROM (SELECT DISTINCT * FROM asset_returns) r LEFT JOIN firms f ON f.firm_id = r.firm_id GROUP BY 1, 2

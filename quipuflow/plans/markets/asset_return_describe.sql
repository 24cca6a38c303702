WITH series AS (
    SELECT firm_id, series_name, CASE WHEN isfinite(observed) THEN observed END AS x
    FROM (SELECT DISTINCT * FROM asset_returns) UNPIVOT INCLUDE NULLS (observed FOR series_name IN (ri, mkt, smb, hml))
)
SELECT firm_id, series_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM series GROUP BY firm_id, series_name

WITH series AS (
    SELECT firm_id, series_name, list(x) AS xs,
           min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM (SELECT DISTINCT * FROM asset_returns) UNPIVOT (x FOR series_name IN (ri, mkt))
    WHERE isfinite(x) GROUP BY firm_id, series_name
)
SELECT firm_id, series_name, bin_no, round(lo + (hi - lo) * (bin_no - 1) / 15, 12) AS bin_low,
       round(lo + (hi - lo) * bin_no / 15, 12) AS bin_high,
       len([x FOR x IN xs IF least(floor(round(15 * (x - lo) / (hi - lo), 9)) + 1, 15) = bin_no]) AS day_count
FROM (SELECT *, unnest(generate_series(1, 15))::INT AS bin_no FROM series)

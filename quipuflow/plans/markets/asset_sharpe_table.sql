SELECT firm_id, series_name, count(*) AS days, avg(x) AS mean_return,
       if(min(x) = max(x), 0, stddev_pop(x)) AS std_return, mean_return / nullif(std_return, 0) AS sharpe
FROM (SELECT DISTINCT * FROM asset_returns WHERE isfinite(ri) AND isfinite(mkt))
UNPIVOT (x FOR series_name IN (ri, mkt))
GROUP BY firm_id, series_name

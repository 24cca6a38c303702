-- uses: usable_days
WITH series AS (FROM usable_days UNPIVOT (x FOR series_name IN (ri, mkt, smb, hml)))
SELECT firm_id, a.series_name AS series_a, b.series_name AS series_b, count(*) AS days,
       covar_samp(a.x, b.x) AS covariance,
       if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
FROM series a JOIN series b USING (firm_id, trade_date) GROUP BY ALL HAVING count(*) >= 2

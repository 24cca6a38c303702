SELECT *, row_number() OVER (PARTITION BY firm_id ORDER BY trade_date) AS day_no,
       count(*) OVER (PARTITION BY firm_id) AS days, day_no > 4 * days // 5 AS is_test
FROM (SELECT DISTINCT * FROM asset_returns)
WHERE isfinite(ri) AND isfinite(mkt) AND isfinite(smb) AND isfinite(hml)

-- uses: usable_days
-- Both models on three kinds of sample, solved by cofactors. For 1F the unused factors get unit variance.
WITH samples AS (
    SELECT 'firm' AS sample_kind, firm_id, ri, mkt, smb, hml FROM usable_days WHERE days >= 8
    UNION ALL SELECT 'training', firm_id, ri, mkt, smb, hml FROM usable_days WHERE days >= 8 AND NOT is_test
    UNION ALL SELECT 'pooled', NULL, ri, mkt, smb, hml FROM usable_days
), designs AS (
    SELECT sample_kind, firm_id, '1F' AS model_name, 2 AS k, ri AS y, mkt AS a, 0 AS b, 0 AS c FROM samples
    UNION ALL SELECT sample_kind, firm_id, '3F', 4, ri, mkt, smb, hml FROM samples
), moments AS (
    SELECT sample_kind, firm_id, model_name, k, count(*) AS n, avg(y) AS my, avg(a) AS ma, avg(b) AS mb, avg(c) AS mc,
           var_pop(y) AS yy, var_pop(a) AS aa, var_pop(b) + (k = 2)::INT AS bb, var_pop(c) + (k = 2)::INT AS cc,
           covar_pop(a, b) AS ab, covar_pop(a, c) AS ac, covar_pop(b, c) AS bc,
           covar_pop(a, y) AS ay, covar_pop(b, y) AS "by", covar_pop(c, y) AS cy
    FROM designs GROUP BY sample_kind, firm_id, model_name, k HAVING min(y) < max(y)
), inverses AS (
    SELECT *, aa * (bb * cc - bc * bc) - ab * (ab * cc - bc * ac) + ac * (ab * bc - bb * ac) AS det,
           (bb * cc - bc * bc) / det AS iaa, (aa * cc - ac * ac) / det AS ibb, (aa * bb - ab * ab) / det AS icc,
           (ac * bc - ab * cc) / det AS iab, (ab * bc - ac * bb) / det AS iac, (ab * ac - aa * bc) / det AS ibc
    FROM moments WHERE det > 1e-11 * aa * bb * cc
), slopes AS (
    SELECT *, iaa * ay + iab * "by" + iac * cy AS on_mkt, iab * ay + ibb * "by" + ibc * cy AS on_smb,
           iac * ay + ibc * "by" + icc * cy AS on_hml
    FROM inverses
)
SELECT sample_kind, firm_id, model_name, n, k, my - on_mkt * ma - on_smb * mb - on_hml * mc AS alpha,
       on_mkt, on_smb, on_hml, n * yy AS sst, n * (yy - on_mkt * ay - on_smb * "by" - on_hml * cy) AS sse,
       [1 + iaa * ma * ma + ibb * mb * mb + icc * mc * mc + 2 * (iab * ma * mb + iac * ma * mc + ibc * mb * mc),
        iaa, ibb, icc] AS leverages
FROM slopes

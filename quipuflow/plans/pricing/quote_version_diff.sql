-- uses: outcomes_by_version
SELECT quote_id,
       CASE WHEN n.error IS NULL AND o.error IS NOT NULL THEN 'added'
            WHEN n.error IS NOT NULL AND o.error IS NULL THEN 'dropped'
            WHEN abs(n.factor_total - o.factor_total) > 1e-12 THEN 'changed' END AS change_kind,
       o.factor_total AS old_factor, n.factor_total AS new_factor,
       o.contract_total AS old_total, n.contract_total AS new_total,
       n.contract_total - o.contract_total AS total_change
FROM outcomes_by_version n JOIN outcomes_by_version o USING (quote_id)
WHERE n.version_age = 1 AND o.version_age = 2 AND change_kind IS NOT NULL

-- uses: outcomes_by_version
SELECT requested_at::DATE AS request_day, count(*) AS requests, count(error) AS errors,
       count(*) FILTER (error IS NULL AND (abs(usd_pct) > 5 OR abs(uf_pct) > 5)) AS index_alarms,
       coalesce(sum(contract_total), 0) AS quoted_total
FROM outcomes_by_version WHERE version_age = 1 GROUP BY ALL

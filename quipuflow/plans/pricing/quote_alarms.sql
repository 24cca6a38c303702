-- uses: outcomes_by_version
WITH contracts AS (
    SELECT *, quantile_cont(adjusted_rate, 0.25) OVER () AS q1, quantile_cont(adjusted_rate, 0.75) OVER () AS q3
    FROM outcomes_by_version WHERE version_age = 1 AND error IS NULL
)
SELECT quote_id, adjusted_rate, contract_total,
       abs(usd_pct) > 5 OR abs(uf_pct) > 5 AS index_alarm,
       contract_total <= 0 AS total_alarm,
       adjusted_rate NOT BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS rate_alarm
FROM contracts WHERE index_alarm OR total_alarm OR rate_alarm

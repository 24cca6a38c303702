-- uses: outcomes_by_version
SELECT quote_id, requested_at, status, error, adjusted_rate, first_payment, contract_total
FROM outcomes_by_version WHERE version_age = 1

-- uses: quote_outcomes
SELECT quote_id, r.requested_at, interval_km, cycle_cost, monthly_km, term_months, axles, zone_name,
       operation_type, adjusted_rate, contract_total, status, error
FROM quote_outcomes JOIN (SELECT DISTINCT * FROM quote_requests) r USING (quote_id)

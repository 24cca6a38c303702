-- uses: outcomes_by_version
SELECT quote_id, client, start_date, axles, zone_name, operation_type, interval_km::INT AS interval_km,
       cycle_cost, monthly_km::INT AS monthly_km, term_months::INT AS term_months, usd_rate, uf_rate,
       usd_weight, uf_weight, factor_total, base_rate, adjusted_rate, first_payment, contract_total
FROM outcomes_by_version WHERE version_age = 1 AND error IS NULL

-- uses: price_contract_portfolio, quote_schedule
SELECT date_trunc('month', due_date)::DATE AS due_month, zone_name, operation_type, count(*) AS instalments,
       count(DISTINCT quote_id) AS contracts, sum(s.monthly_km)::BIGINT AS total_km,
       sum(payment) AS total_payment, sum(payment) / sum(s.monthly_km) AS mean_rate
FROM quote_schedule s JOIN price_contract_portfolio USING (quote_id) GROUP BY ALL

-- uses: price_contract_portfolio
WITH months AS (
    SELECT *, unnest(generate_series(1, term_months))::INT AS month_no FROM price_contract_portfolio
), indexed AS (
    SELECT *, pow(1 + usd_rate, month_no) AS usd_index, pow(1 + uf_rate, month_no) AS uf_index,
           usd_weight * usd_index + uf_weight * uf_index AS blend_index
    FROM months
)
SELECT quote_id, month_no,
       (date_trunc('month', start_date) + to_months(month_no - 1))::DATE + (day(start_date) - 1)::INT AS due_date,
       adjusted_rate * blend_index AS month_rate, monthly_km, month_rate * monthly_km AS payment,
       usd_index, uf_index, blend_index
FROM indexed

-- uses: price_contract_portfolio
WITH figures AS (
    SELECT quote_id, client, start_date, figure, figure LIKE '%rate' AS is_rate,
           (try_cast(amount AS DECIMAL(30, 6)) * 1000000)::HUGEINT AS millionths,
           CASE WHEN is_rate THEN 10000 ELSE 1000000 END AS unit
    FROM price_contract_portfolio
    UNPIVOT (amount FOR figure IN (base_rate, adjusted_rate, first_payment, contract_total))
), half_even AS (
    SELECT *, millionths // unit + (2 * (millionths % unit) + (millionths // unit) % 2 > unit)::INT AS units
    FROM figures
), texts AS (
    SELECT *, coalesce(CASE
        WHEN is_rate THEN replace(format('{:,}', units // 100), ',', '.') || ',' || lpad((units % 100)::VARCHAR, 2, '0')
        ELSE 'CLP ' || replace(format('{:,}', units), ',', '.') END, if(is_rate, 'NA', 'CLP NA')) AS shown
    FROM half_even
)
SELECT quote_id, client, strftime(start_date, '%d-%m-%Y') AS start_text,
       max(shown) FILTER (figure = 'base_rate') AS base_rate_text,
       max(shown) FILTER (figure = 'adjusted_rate') AS adjusted_rate_text,
       max(shown) FILTER (figure = 'first_payment') AS first_payment_text,
       max(shown) FILTER (figure = 'contract_total') AS contract_total_text
FROM texts GROUP BY ALL

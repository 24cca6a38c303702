-- uses: quote_number_parsing
WITH numbers AS (
    SELECT quote_id,
           trunc(max(parsed_value) FILTER (field_name = 'interval_km')) AS interval_km,
           max(parsed_value) FILTER (field_name = 'cycle_cost') AS cycle_cost,
           max(parsed_value) FILTER (field_name = 'usd_pct') AS usd_pct,
           max(parsed_value) FILTER (field_name = 'uf_pct') AS uf_pct,
           trunc(max(parsed_value) FILTER (field_name = 'monthly_km')) AS monthly_km,
           trunc(max(parsed_value) FILTER (field_name = 'term_months')) AS term_months,
           arg_min(problem || ':' || field_name, list_position(
               ['interval_km', 'cycle_cost', 'usd_pct', 'uf_pct', 'monthly_km', 'term_months'], field_name
           )) FILTER (problem IS NOT NULL) AS unreadable
    FROM quote_number_parsing GROUP BY quote_id
), versions AS (
    SELECT factor_version, row_number() OVER (ORDER BY factor_version DESC) AS version_age
    FROM rate_factors GROUP BY factor_version
), checked AS (
    SELECT n.*, version_age, requested_at, client, start_date, axles, zone_name, operation_type, usd_weight_pct,
           usd_pct / 100 AS usd_rate, uf_pct / 100 AS uf_rate,
           usd_weight_pct / 100 AS usd_weight, 1 - usd_weight_pct / 100 AS uf_weight,
           a.factor * z.factor * o.factor AS factor_product,
           CASE WHEN unreadable IS NOT NULL THEN unreadable
                WHEN least(n.interval_km, n.cycle_cost, n.monthly_km, n.term_months) <= 0 THEN 'not_positive'
                WHEN least(usd_pct, uf_pct) <= -100 THEN 'rate_too_low'
                WHEN a.factor IS NULL THEN 'unknown:axles'
                WHEN z.factor IS NULL THEN 'unknown:zone_name'
                WHEN o.factor IS NULL THEN 'unknown:operation_type'
                WHEN start_date IS NULL THEN 'missing:start_date'
                WHEN NOT coalesce(usd_weight_pct BETWEEN 0 AND 100, false) OR n.term_months > 1200
                  OR greatest(n.interval_km, n.monthly_km) > 2147483647 THEN 'out_of_range' END AS error
    FROM numbers n
    JOIN (SELECT DISTINCT * EXCLUDE (usd_pct, uf_pct) FROM quote_requests) USING (quote_id)
    JOIN versions v ON version_age <= 2
    LEFT JOIN rate_factors a
           ON a.factor_version = v.factor_version AND a.dimension_name = 'axles' AND a.factor_key = axles
    LEFT JOIN rate_factors z
           ON z.factor_version = v.factor_version AND z.dimension_name = 'zone_name' AND z.factor_key = zone_name
    LEFT JOIN rate_factors o
           ON o.factor_version = v.factor_version AND o.dimension_name = 'operation_type'
          AND o.factor_key = operation_type
)
SELECT *,
       CASE WHEN error IS NULL THEN 'OK' ELSE 'ERROR' END AS status,
       CASE WHEN error IS NULL THEN factor_product END AS factor_total,
       CASE WHEN error IS NULL THEN cycle_cost / (4 * interval_km) END AS base_rate,
       base_rate * factor_total AS adjusted_rate,
       [adjusted_rate * (usd_weight * pow(1 + usd_rate, m) + uf_weight * pow(1 + uf_rate, m)) * monthly_km
        FOR m IN generate_series(1, CASE WHEN error IS NULL THEN term_months::BIGINT END)] AS payments,
       payments[1] AS first_payment,
       list_sum(payments) AS contract_total
FROM checked

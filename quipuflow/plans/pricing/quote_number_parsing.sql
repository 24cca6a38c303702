WITH fields AS (
    SELECT quote_id, field_name, trim(typed, E' \t\r\n') AS typed
    FROM (SELECT DISTINCT * FROM quote_requests)
    UNPIVOT INCLUDE NULLS (
        typed FOR field_name IN (interval_km, cycle_cost, usd_pct, uf_pct, monthly_km, term_months)
    )
), plain AS (
    SELECT *, trim(
        CASE WHEN contains(typed, ',') AND NOT regexp_matches(typed, '[0-9],[0-9]{3}$')
             THEN replace(replace(typed, '.', ''), ',', '.')
             ELSE replace(replace(typed, '.', ''), ' ', '') END, E' \t\r\n') AS digits
    FROM fields
), numbers AS (
    SELECT *, CASE WHEN regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    AND isfinite(try_cast(digits AS DOUBLE))
                   THEN try_cast(digits AS DOUBLE) END AS parsed_value
    FROM plain
)
SELECT quote_id, field_name, parsed_value,
       CASE WHEN coalesce(typed, '') = '' THEN 'missing' WHEN parsed_value IS NULL THEN 'not_numeric' END AS problem
FROM numbers

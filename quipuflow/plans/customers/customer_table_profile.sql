WITH cells AS (
    SELECT 'customer_revenue' AS table_name, column_name, is_missing
    FROM (SELECT COLUMNS('_id$') IS NULL, coalesce(isnan(COLUMNS('_revenue$')), true) FROM customer_revenue)
    UNPIVOT (is_missing FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customer_purchases', column_name, is_missing
    FROM (SELECT COLUMNS(*) IS NULL FROM customer_purchases)
    UNPIVOT (is_missing FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, ordinal_position::INT AS column_no,
       replace(lower(data_type), 'varchar', 'string') AS data_type,
       count(*) AS row_count, count(*) FILTER (is_missing) AS missing_count
FROM cells JOIN information_schema.columns USING (table_name, column_name) GROUP BY ALL

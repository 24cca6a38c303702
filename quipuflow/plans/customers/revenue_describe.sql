WITH revenues AS (
    SELECT column_name, CASE WHEN isfinite(revenue) THEN revenue END AS x
    FROM customer_revenue UNPIVOT INCLUDE NULLS (revenue FOR column_name IN (vehicle_revenue, workshop_revenue))
)
SELECT column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM revenues GROUP BY column_name

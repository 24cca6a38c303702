WITH usable AS (
    SELECT row_id,
           CASE WHEN isfinite(vehicle_revenue) AND vehicle_revenue >= 0 THEN vehicle_revenue END AS vehicle,
           CASE WHEN isfinite(workshop_revenue) AND workshop_revenue >= 0 THEN workshop_revenue END AS workshop
    FROM customer_revenue
), filled AS (
    SELECT row_id, coalesce(vehicle, (SELECT median(vehicle) FROM usable)) AS vehicle_revenue,
           coalesce(workshop, (SELECT median(workshop) FROM usable)) AS workshop_revenue
    FROM usable
), logs AS (
    SELECT *, vehicle_revenue + workshop_revenue AS total_revenue,
           ln(1 + vehicle_revenue) AS log_vehicle, ln(1 + workshop_revenue) AS log_workshop
    FROM filled WHERE total_revenue IS NOT NULL
)
SELECT *,
       coalesce((log_vehicle - avg(log_vehicle) OVER ()) / nullif(stddev_pop(log_vehicle) OVER (), 0), 0)
           AS z_vehicle,
       coalesce((log_workshop - avg(log_workshop) OVER ()) / nullif(stddev_pop(log_workshop) OVER (), 0), 0)
           AS z_workshop
FROM logs

WITH trimmed AS (
    SELECT row_id, regexp_replace(COLUMNS(* EXCLUDE row_id), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM customer_purchases
), numbers AS (
    SELECT row_id, try_cast(
        regexp_extract(COLUMNS('purchase_count|total_amount'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE
    )
    FROM trimmed
)
SELECT row_id, coalesce(customer_id, '') AS customer_id, coalesce(customer_type, 'DESCONOCIDO') AS customer_type,
       coalesce(zone_name, 'DESCONOCIDO') AS zone_name,
       CASE WHEN isfinite(n.purchase_count) THEN n.purchase_count END AS purchase_count,
       CASE WHEN isfinite(n.total_amount) THEN n.total_amount END AS total_amount,
       try_cast(regexp_extract(last_purchase, '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d)?$') AS TIMESTAMP)
           AS last_purchase
FROM trimmed JOIN numbers n USING (row_id)

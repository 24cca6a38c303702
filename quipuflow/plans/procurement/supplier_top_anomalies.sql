-- uses: procurement_anomalies
SELECT supplier_code, (row_number() OVER (supplier ORDER BY amount DESC, tender_id))::INT AS amount_rank, tender_id,
       amount, count(*) OVER supplier AS supplier_anomalies, sum(amount) OVER supplier AS anomalous_amount,
       supplier_anomalies / usable AS anomaly_rate
FROM (SELECT *, count(*) OVER (PARTITION BY supplier_code) AS usable FROM procurement_anomalies)
WHERE is_anomaly
WINDOW supplier AS (PARTITION BY supplier_code)
QUALIFY amount_rank <= 10

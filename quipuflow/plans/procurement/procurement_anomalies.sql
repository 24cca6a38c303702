-- uses: density_clusters
SELECT tender_id, supplier_code, amount, is_core, cluster_no, cluster_no = -1 AS is_anomaly
FROM density_clusters JOIN tenders USING (tender_id) WHERE radius_tenths = 15

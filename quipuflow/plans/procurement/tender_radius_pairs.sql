-- uses: tender_distances
SELECT tender_a, tender_b, distance, a.supplier_code = b.supplier_code AS same_supplier
FROM tender_distances JOIN tenders a ON a.tender_id = tender_a JOIN tenders b ON b.tender_id = tender_b
WHERE tender_a < tender_b AND distance <= 0.1

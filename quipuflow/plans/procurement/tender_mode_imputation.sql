WITH filled AS (
    SELECT *,
           (SELECT supplier_size FROM tenders WHERE supplier_size IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS commonest_size,
           (SELECT modality FROM tenders WHERE modality IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS commonest_modality
    FROM tenders
)
SELECT tender_id, coalesce(supplier_size, commonest_size) AS supplier_size,
       coalesce(modality, commonest_modality) AS modality,
       filled.supplier_size IS NULL AND commonest_size IS NOT NULL AS size_filled,
       filled.modality IS NULL AND commonest_modality IS NOT NULL AS modality_filled
FROM filled

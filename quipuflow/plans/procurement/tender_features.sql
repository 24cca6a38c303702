WITH measured AS (
    SELECT *, list_position(['pequeña', 'mediana', 'grande'], supplier_size) AS size_rank,
           coalesce(contains(modality, 'Trato Directo'), false)::INT AS is_direct,
           count(*) OVER (PARTITION BY supplier_code) AS supplier_awards,
           supplier_awards / count(*) OVER () AS award_share,
           avg(is_direct) OVER (PARTITION BY supplier_code) AS direct_rate
    FROM tenders
), usable AS (
    SELECT *, ln(1 + amount) AS log_amount FROM measured
    WHERE supplier_code IS NOT NULL AND bidders IS NOT NULL AND process_days IS NOT NULL
      AND isfinite(amount) AND amount >= 0 AND size_rank IS NOT NULL
), features AS (
    SELECT tender_id, log_amount AS z_amount, bidders AS z_bidders, process_days AS z_days, size_rank AS z_size,
           award_share AS z_share, direct_rate AS z_direct
    FROM usable
), scaled AS (
    SELECT tender_id,
           coalesce((COLUMNS('^z_.*') - avg(COLUMNS('^z_.*')) OVER ())
                    / nullif(stddev_pop(COLUMNS('^z_.*')) OVER (), 0), 0) AS '\0'
    FROM features
)
SELECT tender_id, log_amount, size_rank, is_direct, supplier_awards, award_share, direct_rate,
       scaled.* EXCLUDE tender_id
FROM usable JOIN scaled USING (tender_id)

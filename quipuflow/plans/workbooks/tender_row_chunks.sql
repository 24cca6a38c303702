-- Holds for amounts that DuckDB prints without an exponent.
WITH texts AS (
    SELECT row_number() OVER (ORDER BY tender_id) AS row_no, * REPLACE (
        CASE WHEN isfinite(amount) THEN regexp_replace(amount::VARCHAR, '\.0$', '')
             WHEN isinf(amount) THEN if(amount > 0, 'Inf', '-Inf') END AS amount
    )
    FROM tenders
), sentences AS (
    SELECT row_no, format(
        'tender_id={} | supplier_code={} | awarded_on={} | amount={} | bidders={} | process_days={} | '
        || 'supplier_size={} | modality={}',
        tender_id, supplier_code, awarded_on, amount, bidders, process_days, supplier_size, modality
    ) AS sentence
    FROM (SELECT row_no, coalesce(COLUMNS(* EXCLUDE row_no)::VARCHAR, 'NA') FROM texts)
)
SELECT (row_no - 1) // 40 + 1 AS chunk_no, min(row_no) AS row_start, max(row_no) AS row_end,
       format(E'Rows {}-{}:\n', row_start, row_end) || string_agg(sentence, E'\n' ORDER BY row_no) AS chunk_text
FROM sentences GROUP BY chunk_no

WITH binned AS (
    SELECT firm_id, ceil(round(100 * beta, 9) - 0.5)::BIGINT AS bin_no FROM firms WHERE isfinite(beta) AND beta <= 2.5
), bins AS (
    SELECT unnest(generate_series(min(bin_no) - 1, max(bin_no) + 1)) AS bin_no FROM binned
)
SELECT bin_no, bin_no / 100 AS bin_centre, count(firm_id) AS firm_count
FROM bins LEFT JOIN binned USING (bin_no) GROUP BY bin_no

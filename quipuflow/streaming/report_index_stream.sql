-- uses: report_word_chunks
SELECT report_id, page_count, count(chunk_no) AS chunk_count, coalesce(sum(word_count), 0)::BIGINT AS word_count,
       coalesce(sum(len(regexp_extract_all(lower(chunk_text), '[\pL\p{Nd}]+'))), 0)::BIGINT AS token_count
FROM (SELECT DISTINCT report_id, coalesce(len(string_split(report_text, chr(12))), 0) AS page_count FROM report_files)
LEFT JOIN report_word_chunks USING (report_id) GROUP BY report_id, page_count

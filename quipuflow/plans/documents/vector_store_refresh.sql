-- uses: report_index_build
SELECT sha256(chunk_text) AS text_hash, chunk_text, any_value(embedding) AS embedding,
       if(min(received_at) < '2026-01-01', 1, 2) AS first_load
FROM report_index_build JOIN report_files USING (report_id) GROUP BY chunk_text

-- uses: report_word_chunks, report_text_vectors
SELECT report_id, chunk_no, page_no, chunk_text, embedding
FROM report_word_chunks JOIN report_text_vectors ON text = chunk_text

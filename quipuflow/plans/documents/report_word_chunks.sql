-- uses: report_page_ingest
WITH worded AS (
    SELECT report_id, page_no, regexp_extract_all(replace(page_text, E'-\n', ''), '[^\t-\r\x85\pZ]+') AS words
    FROM report_page_ingest
), chunks AS (
    SELECT report_id, page_no, skipped, words[skipped + 1 : skipped + 500] AS words
    FROM (SELECT *, unnest(range(0, len(words), 500)) AS skipped FROM worded)
)
SELECT report_id, (row_number() OVER (PARTITION BY report_id ORDER BY page_no, skipped))::INT AS chunk_no, page_no,
       len(words)::INT AS word_count, array_to_string(words, ' ') AS chunk_text
FROM chunks

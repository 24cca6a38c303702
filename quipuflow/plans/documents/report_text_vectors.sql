-- uses: report_word_chunks
WITH slots AS (
    SELECT text, [('0x' || md5(token)[:2])::INT FOR token IN regexp_extract_all(lower(text), '[\pL\p{Nd}]+')] AS hit
    FROM (SELECT chunk_text AS text FROM report_word_chunks UNION SELECT question FROM questions)
)
SELECT text, [coalesce(counts[slot::INT], 0)::DOUBLE FOR slot IN range(256)] AS embedding
FROM (SELECT text, list_histogram(hit) AS counts FROM slots)

-- uses: report_index_build, report_text_vectors
WITH scores AS (
    SELECT question_id, c.report_id, chunk_no, page_no,
           if(list_sum(v.embedding) * list_sum(c.embedding) = 0, 0, list_cosine_similarity(v.embedding, c.embedding))
               AS score
    FROM (SELECT DISTINCT * FROM questions) q
    JOIN report_text_vectors v ON text = question
    JOIN report_index_build c ON q.report_id IS NULL AND q.file_id IS NULL
)
SELECT question_id,
       (row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, report_id, chunk_no))::INT
           AS hit_rank,
       report_id, chunk_no, page_no, score
FROM scores QUALIFY hit_rank <= 4

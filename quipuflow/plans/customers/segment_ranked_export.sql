-- uses: purchases_cleaning, commercial_scores
SELECT row_id, row_number() OVER (
           ORDER BY list_position(['BAJO', 'MEDIO', 'ALTO'], segment), total_amount DESC NULLS LAST, row_id
       ) AS list_no, segment, customer_id, total_amount
FROM purchases_cleaning JOIN commercial_scores USING (row_id)

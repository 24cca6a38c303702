-- uses: purchases_cleaning, commercial_scores
WITH offers AS (
    SELECT zone_name, segment AS actual, unnest(['BAJO', 'MEDIO', 'ALTO']) AS offered, unnest([1, 2, 3]) AS segment_no
    FROM purchases_cleaning JOIN commercial_scores USING (row_id)
)
SELECT zone_name, offered AS segment, segment_no, count(*) FILTER (actual = offered) AS row_count,
       row_count / count(*) AS zone_share
FROM offers GROUP BY zone_name, offered, segment_no

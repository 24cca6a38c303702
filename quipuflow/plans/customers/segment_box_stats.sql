-- uses: purchases_cleaning, commercial_scores
WITH measures AS (
    SELECT segment, measure_name, x, quantile_cont(x, [0.25, 0.5, 0.75]) OVER (PARTITION BY segment, measure_name) AS q
    FROM (SELECT * FROM purchases_cleaning JOIN commercial_scores USING (row_id))
    UNPIVOT (x FOR measure_name IN (total_amount, purchase_count))
    WHERE x >= 0 OR measure_name = 'purchase_count'
), fenced AS (
    SELECT *, x BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside FROM measures
)
SELECT segment, measure_name, count(*) AS value_count, q[1] AS q1, q[2] AS q2, q[3] AS q3,
       least(min(x) FILTER (inside), q[1]) AS whisker_low, greatest(max(x) FILTER (inside), q[3]) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM fenced GROUP BY segment, measure_name, q

-- uses: purchases_cleaning
WITH measured AS (
    SELECT row_id, purchase_count, CASE WHEN total_amount >= 0 THEN total_amount END AS spending,
           (date_diff('second', last_purchase, max(last_purchase) OVER ()) // 86400 + 1)::INT AS recency_days,
           spending / nullif(purchase_count, 0) AS ticket
    FROM purchases_cleaning
), scored AS (
    SELECT row_id, recency_days, coalesce(ticket, median(ticket) OVER ()) AS average_ticket,
           0.45 * ln(1 + coalesce(spending, median(spending) OVER (), 0))
           + 0.35 * coalesce(purchase_count, median(purchase_count) OVER (), 0)
           - 0.20 * coalesce(recency_days, median(recency_days) OVER (), 0) AS score
    FROM measured
)
-- A score is at most the quantile at p exactly if at most p * (n - 1) scores lie below it.
SELECT *, CASE WHEN 3 * (rank() OVER (ORDER BY score) - 1) <= count(*) OVER () - 1 THEN 'BAJO'
               WHEN 3 * (rank() OVER (ORDER BY score) - 1) <= 2 * (count(*) OVER () - 1) THEN 'MEDIO'
               ELSE 'ALTO' END AS segment
FROM scored
